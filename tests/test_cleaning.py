import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillcast.operators.cleaning import clean_order_lines, order_totals
from tillcast.sources.tables import order_lines, stream_table
from tillcast.streaming.order_totals import LOADS, _in_lists, live_order_totals, read_order_totals, start_order_totals


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_loading_a_line_again_changes_only_its_count(spark, tiny_dir):
    lines = order_lines(spark, tiny_dir)
    latest = lines.groupBy("ORDERNUMBER", "ORDERLINENUMBER").agg(F.max("row_id").alias("row_id")).select("row_id")
    again = lines.join(latest, "row_id").withColumn("row_id", F.col("row_id") + 10 ** 9).select(*lines.columns)
    before, after = clean_order_lines(lines), clean_order_lines(lines.unionByName(again))
    assert _rows(before.withColumn("n_loads", F.col("n_loads") + 1)) == _rows(after)


def _load(lines, changes):
    """Made-up later loads of some lines with other values."""
    return lines.withColumn("row_id", F.col("row_id") + 2 ** 58).withColumns(changes)


def _same(got, want):
    got, want = _rows(got), _rows(want)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], rel=1e-12, abs=1e-6)


def test_totals_follow_late_moved_and_missing_values(spark, tiny_dir):
    """Lines arrive in three files and two runs; some move, some lose values, one product line becomes empty."""
    base = tempfile.mkdtemp(prefix="run-")
    source, totals, checkpoint = (os.path.join(base, n) for n in ("source", "totals", "checkpoint"))
    lines = order_lines(spark, tiny_dir)
    first, second = lines.where("row_id % 3 > 0"), lines.where("row_id % 3 = 0")
    moved = _load(lines.where("ORDERNUMBER % 5 = 0"), {"ORDERDATE": F.lit("2/3/2004 0:00"), "SALES": F.lit(1.5)})
    unread = _load(lines.where("ORDERNUMBER % 5 = 1"), {"ORDERDATE": F.lit("TBD"), "QUANTITYORDERED": F.lit(None).cast("int"),
                                                         "SALES": F.lit(float("nan"))})
    gone = _load(lines.where(F.col("PRODUCTLINE") == "Trains"), {"PRODUCTLINE": F.lit("Toys")})

    def run():
        start_order_totals(stream_table(spark, source, "order_lines", 1), totals, checkpoint).awaitTermination()

    # The later loads come first, so the order of arrival must not matter.
    seen = []
    for part in (first, moved):
        part.coalesce(1).write.mode("append").parquet(f"{source}/order_lines.parquet")
        seen.append(part)
    run()
    _same(read_order_totals(spark, totals), order_totals(clean_order_lines(seen[0].unionByName(seen[1]))))
    for part in (second, unread, gone):
        part.coalesce(1).write.mode("append").parquet(f"{source}/order_lines.parquet")
        seen.append(part)
    run()
    run()
    everything = seen[0]
    for part in seen[1:]:
        everything = everything.unionByName(part)
    want = order_totals(clean_order_lines(everything))
    _same(read_order_totals(spark, totals), want)
    assert want.where("month_end is null").count() and not want.where("product_line = 'Trains'").count()


def test_live_totals_equal_the_batch_totals(spark, odd_dir):
    _same(live_order_totals(spark, odd_dir), order_totals(clean_order_lines(order_lines(spark, odd_dir))))


def test_loads_that_share_a_state_travel_in_one_row():
    """Made-up loads: two of one order, one of its neighbour, and two without an order number."""
    loads = {"orders": [1, 1, 2, None, 1, None], "order_number": [8, 9, 16, None, 8, None],
             "order_line_number": [1, 1, 1, 1, None, 1], "row_id": [1, 2, 3, 4, 5, 4], "month_end": [None] * 6,
             "product_line": ["Ships", None, "", "Ships", "Toys", "Ships"], "quantity": [1, 2, None, 4, 5, 4],
             "order_value": [1.5, None, 3.0, 4.0, 5.0, 4.0]}
    batch = pa.RecordBatch.from_pydict(loads)
    rows = {r["orders"]: r for b in _in_lists(iter([batch, batch.slice(0, 0)])) for r in b.to_pylist()}
    assert rows.keys() == {1, 2, None}
    for group, row in rows.items():
        at = [i for i, g in enumerate(loads["orders"]) if g == group]
        assert {c: row[c] for c in LOADS} == {c: [loads[c][i] for i in at] for c in LOADS}
