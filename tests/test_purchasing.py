import os

import pytest
from pyspark.sql import functions as F

from tillcast.operators import cleaning
from tillcast.operators.purchasing import purchase_orders


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return cleaning.clean_order_lines(spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))).persist()


def _by_month(plan):
    return {(r.product_code, r.month_end): r for r in plan.collect()}


def test_a_month_changes_no_earlier_order(lines):
    before = _by_month(purchase_orders(lines))
    month = sorted({m for _, m in before})[6]
    changed = F.when(F.last_day(F.to_date("order_ts")) == F.lit(month), F.col("quantity") * 3).otherwise(F.col("quantity"))
    after = _by_month(purchase_orders(lines.withColumn("quantity", changed)))
    for key, row in before.items():
        if key[1] <= month:
            assert (row.stock_units, row.ordered_units) == (after[key].stock_units, after[key].ordered_units)
    assert any(row.ordered_units != after[key].ordered_units for key, row in before.items())


def test_no_dated_lines_give_no_orders(lines):
    assert purchase_orders(lines.limit(0)).count() == 0
