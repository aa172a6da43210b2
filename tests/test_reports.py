import datetime as dt
import glob
import math
import os

import duckdb
import pytest
from tillcast.plans import preparation, reporting

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tillcast", "plans")
JOBS = {
    **{n: getattr(reporting, n) for n in (
        "schema_report", "table_shape", "null_counts", "data_profile", "order_date_range", "parse_order_dates",
        "calendar_features", "holiday_flags", "prediction_errors", "holdout_metrics", "worst_predictions",
        "weekly_error", "error_degradation_alert", "monthly_sales")},
    **{n: getattr(preparation, n) for n in ("feature_manifest", "holdout_split", "cv_folds", "chronological_split",
                                                "clean_order_lines")},
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def test_outlier_fences_and_clipping(spark):
    from tillcast.operators.outliers import clip_to_fences, outlier_fences
    # Made-up values: 1..100 plus one huge value and a missing one.
    rows = [(float(i),) for i in range(1, 101)] + [(1e9,), (None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double")
    f = outlier_fences(df, ["x"], 0.01, 0.99)
    r = f.first()
    assert r.n_values == 101 and r.lower_fence == 2.0 and r.upper_fence == 100.0
    assert (r.n_below, r.n_above) == (1, 1)
    clipped = sorted(v.x for v in clip_to_fences(df.filter("x is not null and not isnan(x)"), f).collect())
    assert clipped[0] == 2.0 and clipped[-1] == 100.0 and len(clipped) == 101


def test_preview_is_the_first_lines_in_load_order(spark, odd_dir):
    got = [r.row_id for r in reporting.preview(spark, odd_dir).collect()]
    ids = sorted(r.row_id for r in spark.read.parquet(os.path.join(odd_dir, "order_lines.parquet"))
                 .select("row_id").collect())
    assert got == ids[:5]
