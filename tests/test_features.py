import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from tillcast.operators.features import feature_table, leak_free_features
from tillcast.spec import SalesSpec

FEATURES = SalesSpec().history_columns + SalesSpec().customer_columns


def _compare(got: pd.DataFrame, want: pd.DataFrame):
    for c in FEATURES:
        a, b = got[c].astype(float), want[c].astype(float)
        ok = np.isclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True)
        assert ok.all(), (c, int((~ok).sum()))


@pytest.mark.parametrize("folder,segment", [("tiny", 40), ("tiny", 1_000_000), ("odd", 97)])
def test_feature_table_matches_brute_force(spark, tiny_dir, odd_dir, folder, segment):
    path = os.path.join(tiny_dir if folder == "tiny" else odd_dir, "order_lines.parquet")
    df = spark.read.parquet(path)
    got = feature_table(df, SalesSpec(segment_rows=segment)).toPandas().set_index("row_id").sort_index()
    want = brute.features(pd.read_parquet(path))
    assert len(got) == len(want) == df.count()
    _compare(got, want)


def test_wanted_columns_travel_with_the_lines(spark, odd_dir):
    """Without texts to add, the lines aren't joined to their features by row id."""
    df = spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
    narrow = feature_table(df, columns=["MSRP"])
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "Join [row_id" not in plan
    assert narrow.columns == ["row_id", "SALES", "MSRP", "order_ts", *SalesSpec().derived_columns]
    whole = feature_table(df).select(narrow.columns)
    assert narrow.exceptAll(whole).isEmpty() and narrow.count() == whole.count()


def _ramp(spark, n=100, same_date=False, shuffle=False):
    # Made-up rows: one customer, sales 10, 20, ..., every second day.
    base = pd.Timestamp("2003-01-01")
    rows = [(i, (base if same_date else base + pd.Timedelta(days=2 * (i - 1))).strftime("%Y-%m-%d 00:00:00"),
             "Ramp Co", 10.0 * i) for i in range(1, n + 1)]
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "row_id long, ORDERDATE string, CUSTOMERNAME string, SALES double")


def test_ramp_fixture(spark):
    got = {r.row_id: r for r in feature_table(_ramp(spark), SalesSpec(segment_rows=90)).collect()}
    expect = {
        1: (0, 0, 0, 10, None, None, None),
        2: (0, 0, 0, 15, 7.071068, None, None),
        7: (0, 0, 0, 40, 21.602469, None, None),
        8: (10, 0, 0, 50, 24.494897, 7, None),
        31: (240, 10, 0, 280, 88.034084, 0.291667, 30),
        91: (840, 610, 10, 880, 88.034084, 0.083333, 0.491803),
    }
    for i, want in expect.items():
        r = got[i]
        vals = (r.sales_lag_7, r.sales_lag_30, r.sales_lag_90, r.rolling_7day_mean, r.rolling_30day_std,
                r.sales_7day_growth, r.sales_30day_growth)
        for v, w in zip(vals, want):
            assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-6, abs_tol=1e-6), (i, vals, want)
    r = got[50]
    assert (r.cust_SALES_mean, r.cust_SALES_median, r.cust_SALES_max, r.cust_SALES_min) == (505, 505, 1000, 10)
    assert math.isclose(r.cust_SALES_std, 290.114920, rel_tol=1e-7)


def test_ties_do_not_depend_on_input_order(spark):
    a = feature_table(_ramp(spark, same_date=True), SalesSpec(segment_rows=50)).orderBy("row_id").collect()
    b = feature_table(_ramp(spark, same_date=True, shuffle=True).repartition(5),
                      SalesSpec(segment_rows=50)).orderBy("row_id").collect()
    assert a == b


def test_nulls_and_zeros(spark):
    # Made-up rows: one customer with zeros and a missing sale, a one-line
    # customer, and two lines without a customer.
    rows = [(1, "2004-01-01 00:00:00", "Z", 0.0), (2, "2004-01-02 00:00:00", "Z", 0.0),
            (3, "2004-01-03 00:00:00", "Z", 5.0), (4, "2004-01-04 00:00:00", "Z", None),
            (5, "2004-01-05 00:00:00", "Z", 20.0), (6, "2004-01-01 00:00:00", "Solo", 3.0),
            (7, "2004-01-01 00:00:00", None, 1.0), (8, "bad date", None, 2.0)]
    df = spark.createDataFrame(rows, "row_id long, ORDERDATE string, CUSTOMERNAME string, SALES double")
    spec = SalesSpec(lags=(1,), growth_periods=(1,), segment_rows=2)
    got = {r.row_id: r for r in feature_table(df, spec).collect()}
    assert [got[i].sales_lag_1 for i in range(1, 6)] == [0, 0, 0, 5, 0]
    assert [got[i].sales_1day_growth for i in range(1, 6)] == [None, None, None, 0.0, 3.0]
    assert [round(got[i].rolling_7day_mean, 6) for i in range(1, 6)] == [0, 0, 1.666667, 1.666667, 6.25]
    assert got[6].rolling_30day_std is None and got[6].cust_SALES_std is None
    for i in (7, 8):
        assert got[i].sales_lag_1 == 0 and got[i].rolling_7day_mean is None and got[i].cust_SALES_mean is None
    nan_rows = [(r[0], r[1], r[2], float("nan") if r[3] is None and r[0] == 4 else r[3]) for r in rows]
    df2 = spark.createDataFrame(nan_rows, "row_id long, ORDERDATE string, CUSTOMERNAME string, SALES double")
    got2 = {r.row_id: r for r in feature_table(df2, spec).collect()}
    for i in range(1, 9):
        assert tuple(got2[i])[4:] == tuple(got[i])[4:], i


def test_leak_free_features_never_read_the_current_line(spark, tiny_dir):
    df = spark.read.parquet(os.path.join(tiny_dir, "order_lines.parquet"))
    spec = SalesSpec(segment_rows=64)
    target = (df.filter(F.col("CUSTOMERNAME").isNotNull() & F.col("SALES").isNotNull())
              .orderBy(F.col("row_id").desc()).first().row_id)
    bumped = df.withColumn("SALES", F.when(F.col("row_id") == target, F.col("SALES") * 3 + 1)
                           .otherwise(F.col("SALES")))
    history = SalesSpec().history_columns
    a = leak_free_features(df, spec).filter(F.col("row_id") == target).select(*history).first()
    b = leak_free_features(bumped, spec).filter(F.col("row_id") == target).select(*history).first()
    assert a == b
    c = feature_table(bumped, spec).filter(F.col("row_id") == target).select(*history).first()
    d = feature_table(df, spec).filter(F.col("row_id") == target).select(*history).first()
    assert c != d


def test_hot_customer_is_split_across_segments(spark):
    # Made-up lines: one customer owns a third of them; others are small;
    # some lines lack a customer, a sale or a readable date.
    rng = random.Random(11)
    rows = []
    for i in range(1, 3001):
        cust = "Hot Co" if i % 3 == 0 else (None if i % 97 == 0 else f"C{rng.randint(1, 40)}")
        day = pd.Timestamp("2004-01-01") + pd.Timedelta(days=rng.randint(0, 60))
        text = "TBD" if i % 89 == 0 else f"{day.month}/{day.day}/{day.year} 0:00"
        sales = None if i % 53 == 0 else (float("nan") if i % 59 == 0 else round(rng.uniform(-50, 500), 2))
        rows.append((i, text, cust, sales))
    pdf = pd.DataFrame(rows, columns=["row_id", "ORDERDATE", "CUSTOMERNAME", "SALES"])
    df = spark.createDataFrame(rows, "row_id long, ORDERDATE string, CUSTOMERNAME string, SALES double")
    spec = SalesSpec(segment_rows=100)
    table = feature_table(df, spec, partitions=7)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "_seg" in plan
    got = table.toPandas().set_index("row_id").sort_index()
    _compare(got, brute.features(pdf))


def test_leak_free_ramp(spark):
    got = {r.row_id: r for r in leak_free_features(_ramp(spark), SalesSpec(segment_rows=90)).collect()}
    r = got[31]
    # Lags are unchanged; the mean covers lines 24-30; growth is as of line 30.
    assert (r.sales_lag_7, r.sales_lag_30) == (240, 10)
    assert r.rolling_7day_mean == 270
    assert math.isclose(r.sales_7day_growth, 300 / 230 - 1, rel_tol=1e-12)
    assert got[1].rolling_7day_mean is None and got[2].rolling_7day_mean == 10
