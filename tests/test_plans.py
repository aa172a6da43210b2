import os

from tillcast.operators.features import feature_table
from tillcast.plans import reporting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_runs_on_the_jvm(spark, tiny_dir):
    df = feature_table(spark.read.parquet(os.path.join(tiny_dir, "order_lines.parquet")))
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_error_report_scan_is_pruned(spark, tiny_dir):
    plan = _plan(reporting.prediction_errors(spark, tiny_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read)
    assert "CUSTOMERNAME" not in text and "ADDRESSLINE1" not in text and "QUANTITYORDERED" in text
