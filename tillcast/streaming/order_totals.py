"""Monthly totals for each product line, kept current while order lines are loaded.

The state store keeps the values of every order line that totals need, each with
the load that it came from. When a line is loaded again, what it adds to the
totals is taken back and its new values are added, so a line may come late, twice
or changed, and in any order of loading.

Calls to the state store, and rows handed to Python and back, cost far more than
the work on a line. So a few orders with neighbouring numbers share a state, and
their lines travel in lists. No state grows with the table.

Each micro-batch adds its changes to the totals of the batch before and writes
them under its own number. A batch that is replayed after a failure starts from
the same earlier totals and writes the same result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tillcast.functions.dates import month_end
from tillcast.operators.cleaning import AMOUNT, readable_lines
from tillcast.session import folder_name, ship_package, work_dir
from tillcast.sources.tables import stream_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# So many orders share a state. More would spread the cost of a call over more lines, but a batch that has
# one of these orders rewrites the lines of all of them.
ORDERS_TOGETHER = 8
VALUES = ("month_end", "product_line", "quantity", "order_value")
LOADS = ("order_number", "order_line_number", "row_id", *VALUES)
LOAD_LISTS = ("orders long, order_number array<long>, order_line_number array<int>, row_id array<long>, "
              "month_end array<date>, product_line array<string>, quantity array<long>, order_value array<double>")
STATE = ("order_number array<long>, order_line_number array<int>, month_end_load array<long>, month_end array<date>, "
         "product_line_load array<long>, product_line array<string>, quantity_load array<long>, quantity array<long>, "
         "order_value_load array<long>, order_value array<double>")
CHANGE_LISTS = ("month_end array<date>, product_line array<string>, n_lines array<long>, units array<long>, "
                "order_value array<double>")
CHANGES = "month_end date, product_line string, n_lines long, units long, order_value double"
TOTALS = f"month_end date, product_line string, n_lines long, units long, order_value {AMOUNT}"


def _in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the loads of a batch that share a state, with a list for each column."""
    for batch in batches:
        lists = pa.Table.from_batches([batch]).group_by("orders", use_threads=False).aggregate([(c, "list") for c in LOADS])
        yield from lists.select(["orders", *[f"{c}_list" for c in LOADS]]).rename_columns(["orders", *LOADS]).to_batches()


class LineChanges(StatefulProcessor):
    """Turns newly loaded lines into what they take from the totals and add to them."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.lines = handle.getValueState("lines", STATE)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        known = {line[:2]: list(line) for line in zip(*(self.lines.get() or ()))}
        before = {}
        for row in rows:
            for order, number, row_id, *values in zip(*[row[c] for c in LOADS]):
                name = order, number
                line = known.get(name)
                if name not in before:
                    before[name] = None if line is None else tuple(line)
                if line is None:
                    line = known[name] = [order, number] + [None] * (2 * len(VALUES))
                for i, value in enumerate(values, 1):
                    if value is not None and value == value and (line[2 * i] is None or row_id >= line[2 * i]):
                        line[2 * i:2 * i + 2] = row_id, value
        self.lines.update(tuple(zip(*known.values())))
        changes = [_share(line, -1) for line in before.values() if line is not None]
        changes += [_share(known[name], 1) for name in before]
        month_end, product_line, n_lines, units, order_value = zip(*changes)
        yield Row(month_end=month_end, product_line=product_line, n_lines=n_lines, units=units, order_value=order_value)

    def close(self) -> None:
        pass


def _share(line: tuple | list, sign: int) -> tuple:
    month, product, quantity, value = line[3::2]
    return month, product, sign, sign * (quantity or 0), sign * (value or 0.0)


def start_order_totals(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start keeping the totals of the streamed order lines in ``folder``."""
    spark = stream.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    lines = readable_lines(stream).select(
        F.expr(f"order_number div {ORDERS_TOGETHER}").alias("orders"),
        "order_number", "order_line_number", "row_id", month_end(F.col("order_ts")).alias("month_end"), "product_line",
        F.col("quantity").cast("long").alias("quantity"), F.col("order_value").cast("double").alias("order_value"))
    lists = lines.mapInArrow(_in_lists, LOAD_LISTS).groupBy("orders").transformWithState(
        LineChanges(), CHANGE_LISTS, "Update", "None")
    changes = lists.select(F.inline(F.arrays_zip(*lists.columns)))

    def update(batch: DataFrame, number: int) -> None:
        rows = batch.withColumn("order_value", F.col("order_value").cast(AMOUNT))
        if number:
            rows = rows.union(spark.read.schema(TOTALS).parquet(_version(folder, number - 1)))
        totals = rows.groupBy("month_end", "product_line").agg(*[
            F.sum(c).alias(c) for c in ("n_lines", "units", "order_value")]).where("n_lines > 0")
        totals.withColumn("order_value", F.col("order_value").cast(AMOUNT)).coalesce(1).write.mode("overwrite").parquet(
            _version(folder, number))

    writer = changes.writeStream.outputMode("update").foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _version(folder: str, number: int) -> str:
    return os.path.join(folder, f"batch_{number:09d}")


def read_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last batch that was written in full."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "batch_*", "_SUCCESS"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    newest = max((f.getPath().getParent().toString() for f in files), default=None)
    if newest is None:
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(TOTALS).parquet(newest).withColumn("order_value", F.col("order_value").cast("double"))


def live_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the order lines until caught up; return the totals."""
    # Named after the layout of the state: a checkpoint with another layout can't be continued.
    base = os.path.join(work_dir(spark), "streams", "order_totals_in_lists", folder_name(data_dir))
    totals = os.path.join(base, "totals")
    start_order_totals(stream_table(spark, data_dir, "order_lines"), totals, os.path.join(base, "checkpoint")).awaitTermination()
    return read_order_totals(spark, totals)
