"""Ordered sequences that stay distributed when one key is very large.

``Window.partitionBy(key)`` sends every row of a key to one task, so a
customer with a third of all rows would serialise the whole job. Instead the
rows are range-partitioned on the full sort key (key, time, row id), which
splits a hot key across many tasks, and every row gets its global position in
that order. Rows of one key are then consecutive positions, so:

* a row ``n`` places back in its key sits ``n`` positions back globally;
* windows of bounded length run per *segment* of consecutive positions, with a
  halo of the previous segment's last rows, so no task sees more than
  ``segment_rows + lookback`` rows;
* unbounded forward state (the last non-missing value) is carried between
  segments through a small per-(key, segment) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import work_dir

POS = "_pos"
SEG = "_seg"
HALO = "_halo"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_positions(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None,
                     materialize: bool = True) -> DataFrame:
    """Add ``_pos``: 0, 1, 2, ... in the total order ``order``.

    ``order`` must be a total order (end it with a unique id). The rows are
    range-partitioned and sorted once; per-partition counts (one row per
    partition, so their size is bounded by the partition count) give each
    partition's offset. With ``materialize`` the sorted rows are checkpointed
    to the shared work folder, so the sort runs once and a lost executor
    never re-sorts part of it.
    """
    n_parts = _partitions(df, partitions)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    if materialize:
        work_dir(df.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(POS, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def with_segments(df: DataFrame, lookback: int, segment_rows: int) -> tuple[DataFrame, int]:
    """Assign each positioned row to its segment, plus a halo copy in the next.

    A row within ``lookback`` positions of its segment's end is also emitted
    into the following segment with ``_halo`` true, so every row sees its
    previous ``lookback`` rows inside its own segment. Returns the rows and
    the segment length actually used (never below ``lookback``).
    """
    size = max(int(segment_rows), int(lookback), 1)
    own = F.floor(F.col(POS) / size)
    tail = (F.col(POS) % size) >= (size - lookback)
    targets = F.when(tail & F.lit(lookback > 0), F.array(own, own + 1)).otherwise(F.array(own))
    out = (df.withColumn(SEG, F.explode(targets))
           .withColumn(HALO, F.col(SEG) != own))
    return out, size


def carried_last_value(df: DataFrame, key: str, value: str, lookback: int, size: int) -> DataFrame:
    """Per (key, segment the key has rows in): the last non-missing value before the halo.

    The halo of segment s starts at position ``s * size - lookback``; anything
    earlier is summarised here so that a forward fill inside the segment can
    fall back on it. Rows of a key are consecutive, so a key present in
    segment s and earlier is present in segment s - 1. Output columns: key,
    ``_seg``, ``_carry`` (one row per key and segment, so the table is
    bounded by the number of segments plus the number of keys).
    """
    in_head = (F.col(POS) % size) < (size - lookback)
    present = F.col(value).isNotNull()
    blocks = (df.withColumn(SEG, F.floor(F.col(POS) / size))
              .groupBy(key, SEG)
              .agg(F.max(F.when(present & in_head, F.struct(F.col(POS), F.col(value))))[value].alias("_head"),
                   F.max(F.when(present, F.struct(F.col(POS), F.col(value))))[value].alias("_all")))
    w = Window.partitionBy(key).orderBy(SEG)
    before_previous = w.rowsBetween(Window.unboundedPreceding, -2)
    return blocks.select(
        key, SEG,
        F.coalesce(F.lag("_head", 1).over(w), F.last("_all", ignorenulls=True).over(before_previous)).alias("_carry"),
    )
