import os

import pytest
from pyspark.sql import functions as F

from tillcast.operators import demand, features
from tillcast.operators.cleaning import clean_order_lines
from tillcast.operators.next_order import next_order_features
from tillcast.sources.tables import order_lines
from tillcast.spec import SalesSpec


def _check_next_lines(lines):
    """Adds the next line of every customer, which this test makes up, and builds the feature table."""
    spec = SalesSpec()
    names = lines.where("CUSTOMERNAME is not null").select("CUSTOMERNAME").distinct()
    added = names.withColumn("row_id", F.lit(2 ** 60) + F.monotonically_increasing_id())
    table = features.feature_table(lines.unionByName(added, allowMissingColumns=True)).where(F.col("row_id") >= 2 ** 60)
    want = {r[0]: r[1:] for r in table.select("CUSTOMERNAME", *spec.history_columns, *spec.customer_columns).collect()}
    counts = {r[0]: r[1] for r in lines.groupBy("CUSTOMERNAME").count().collect()}
    got = next_order_features(lines).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.n_lines == counts[r.customer_name]
        for mine, theirs in zip(r[2:], want[r.customer_name]):
            assert (mine is None) == (theirs is None), (r, want[r.customer_name])
            assert mine is None or mine == pytest.approx(theirs, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_equal_those_of_an_added_line(spark, data_root, folder):
    _check_next_lines(order_lines(spark, os.path.join(data_root, folder)))


def test_known_values_far_back_and_zero_bases(spark):
    """Made-up customers: one whose last 100 amounts are missing, one with zeros, one without any amount."""
    rows = [(i, "late", 5.0 + i if i < 40 else None) for i in range(140)]
    rows += [(200 + i, "zero", 0.0 if i % 2 else 3.0) for i in range(60)] + [(300, "none", None)]
    lines = spark.createDataFrame(rows, "row_id long, CUSTOMERNAME string, SALES double").withColumn("ORDERDATE", F.lit("1/2/2004 0:00"))
    _check_next_lines(lines)


def _error(forecast):
    return forecast.where("is_backtest").agg(F.sum(F.abs(F.col("actual_units") - F.col("forecast_units")))).first()[0]


def test_later_quantities_change_no_tested_forecast(spark, tiny_dir):
    lines = clean_order_lines(order_lines(spark, tiny_dir))
    start = demand.demand_forecast(lines).agg(F.min("month_end")).first()[0].replace(day=1)
    changed = lines.withColumn("quantity", F.when(F.col("order_ts") >= F.lit(start), F.col("quantity") * 9).otherwise(F.col("quantity")))
    tested = [sorted(map(tuple, demand.demand_forecast(x).where("is_backtest").select(
        "product_code", "month_end", "forecast_units").collect())) for x in (lines, changed)]
    assert tested[0] == tested[1]


def test_no_dated_line_gives_no_forecast(spark, tiny_dir):
    lines = order_lines(spark, tiny_dir).withColumn("ORDERDATE", F.lit("TBD"))
    assert demand.demand_forecast(clean_order_lines(lines)).count() == 0
