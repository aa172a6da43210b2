"""Profiling and error-report jobs over an order-lines table folder.

Each job takes a session and the folder holding the parquet tables and
returns a DataFrame. The error reports use a fixed stand-in predictor
(quantity times unit price) so that their numbers are exact; the training
report produces the same tables from a fitted model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import evaluation, outliers, profiling
from tillcast.operators.features import with_order_ts
from tillcast.operators.sizing import broadcast_if_small
from tillcast.sources.tables import holiday_calendar, order_lines, read_table
from tillcast.functions.dates import calendar_columns, holiday_flag, parse_order_ts
from tillcast.spec import SalesSpec


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the order table with its SQL type, in table order."""
    return profiling.schema_report(read_table(spark, data_dir, "order_lines", declared=False))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the order table."""
    return profiling.table_shape(read_table(spark, data_dir, "order_lines", declared=False))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the order table (NaN counts for floats)."""
    return profiling.null_counts(read_table(spark, data_dir, "order_lines", declared=False))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, types and missing counts in one table: the first look at new data."""
    return profiling.data_profile(read_table(spark, data_dir, "order_lines", declared=False))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first lines of the order table in load order."""
    return profiling.preview(order_lines(spark, data_dir), ["row_id"], n)


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest readable order time, with dated and undated counts."""
    return profiling.order_date_range(order_lines(spark, data_dir))


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order date text as a timestamp, and whether it could be read."""
    ts = parse_order_ts(F.col("ORDERDATE"))
    return order_lines(spark, data_dir).select("row_id", ts.alias("order_ts"), ts.isNotNull().alias("date_ok"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday (Monday 0), day of month, month, quarter, year and weekend flag."""
    df = with_order_ts(order_lines(spark, data_dir))
    cols = calendar_columns(F.col("order_ts"))
    return df.select("row_id", *[c.alias(n) for n, c in cols.items()])


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flags from the default six dates and from the holiday calendar.

    The calendar's distinct dates are joined on the order time's midnight; a
    time of day other than 00:00 never matches. The distinct dates are at
    most one per calendar day, and are broadcast after their count is checked.
    """
    spec = SalesSpec()
    df = with_order_ts(order_lines(spark, data_dir))
    days = (holiday_calendar(spark, data_dir).select(F.col("holiday_date").alias("_day")).distinct()
            .withColumn("_hit", F.lit(1)))
    midnight = F.when(F.col("order_ts") == F.to_date("order_ts").cast("timestamp_ntz"), F.to_date("order_ts"))
    return (df.select("row_id", "order_ts", midnight.alias("_day"))
            .join(broadcast_if_small(days), "_day", "left")
            .select("row_id",
                    holiday_flag(F.col("order_ts"), spec.holidays).alias("is_holiday_default"),
                    F.coalesce(F.col("_hit"), F.lit(0)).alias("is_holiday_calendar")))


def _stand_in_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_errors(evaluation.stand_in_predictions(order_lines(spark, data_dir)))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per evaluated line: order time, actual, stand-in prediction and absolute error."""
    return _stand_in_errors(spark, data_dir).select("row_id", "order_ts", "actual", "predicted", "error")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of the stand-in predictor over every evaluated line."""
    return evaluation.holdout_metrics(_stand_in_errors(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lines with the largest stand-in error."""
    return evaluation.worst_predictions(_stand_in_errors(spark, data_dir))


def weekly_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stand-in error per Monday-to-Sunday week, empty weeks as NULL."""
    return evaluation.weekly_error(_stand_in_errors(spark, data_dir))


def error_degradation_alert(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Weeks whose mean error exceeds ``factor`` times the overall MAE: retrain signals."""
    errors = _stand_in_errors(spark, data_dir)
    return evaluation.error_alerts(evaluation.weekly_error(errors), evaluation.holdout_metrics(errors), factor)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar month, labelled by month end; empty months are 0."""
    return evaluation.monthly_totals(with_order_ts(order_lines(spark, data_dir)))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st and 99th percentile fences of sales, quantity and unit price, with
    the number of lines beyond each fence."""
    return outliers.outlier_fences(order_lines(spark, data_dir), ["SALES", "QUANTITYORDERED", "PRICEEACH"])
