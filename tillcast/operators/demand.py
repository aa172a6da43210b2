"""Monthly demand for each product, forecast with a seasonal index shared by all products.

A product has too few orders to show its own seasons, so they are taken from all
products together: the share of a year's units that each calendar month has. A
product's level is its mean demand over the last months, seasons taken out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVEL_MONTHS = 12


def monthly_units(lines: DataFrame) -> DataFrame:
    """product_code, month (its first day) and units of the clean order lines that have a date and a product."""
    dated = lines.where(F.col("order_ts").isNotNull() & F.col("product_code").isNotNull())
    month = F.trunc(F.to_date("order_ts"), "month").alias("month")
    return dated.groupBy("product_code", month).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def _seasons(totals: DataFrame) -> DataFrame:
    """calendar month, and how its units compare with the mean month of the year around it (1: equal).

    ``totals`` has one row a month, for each month ``until`` which orders are known.
    Months that never occurred count as average.
    """
    year = Window.partitionBy("until").orderBy("month").rowsBetween(-5, 6)
    level = F.avg("units").over(year)
    ratio = F.when((F.count("units").over(year) >= 7) & (level > 0), F.greatest(F.col("units") / level, F.lit(0.05)))
    return (totals.select("until", F.month("month").alias("season"), ratio.alias("ratio"))
            .groupBy("until", "season").agg(F.avg("ratio").alias("index")))


def forecasts(units: DataFrame, products: DataFrame, until: Sequence[dt.date], ahead: int) -> DataFrame:
    """Forecasts of each product for the ``ahead`` months after each month ``until`` which orders are known."""
    known = F.explode(F.array(*[F.lit(month) for month in until])).alias("until")
    past = units.select("*", known).where(F.col("month") <= F.col("until"))
    seasons = F.broadcast(_seasons(past.groupBy("until", "month").agg(F.sum("units").alias("units"))))  # 12 rows for each
    index = F.coalesce("index", F.lit(1.0))
    first = units.agg(F.min("month")).first()[0] or until[0]
    months = F.least(F.lit(LEVEL_MONTHS), F.months_between("until", F.lit(first)).cast("int") + 1)
    recent = (past.where(F.col("month") > F.add_months("until", -LEVEL_MONTHS)).withColumn("season", F.month("month"))
              .join(seasons, ["until", "season"], "left")
              .groupBy("until", "product_code").agg(F.sum(F.col("units") / index / months).alias("level")))
    steps = F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("step")
    wanted = products.select("product_code", known).select("*", steps).withColumn("month", F.add_months("until", F.col("step")))
    return (wanted.withColumn("season", F.month("month")).join(recent, ["until", "product_code"], "left")
            .join(seasons, ["until", "season"], "left")
            .select("product_code", "until", "month",
                    F.greatest(F.coalesce("level", F.lit(0.0)) * index, F.lit(0.0)).alias("forecast_units")))


def demand_forecast(lines: DataFrame, ahead: int = 3) -> DataFrame:
    """Forecast units of every product for the next months, and for the last ones as a test of the method.

    The last ``ahead`` months are forecast from the orders before them and stand
    beside their actual units; the months after them use all orders. No dated line,
    no rows.
    """
    units = monthly_units(lines).persist()
    products = lines.where(F.col("product_code").isNotNull()).select("product_code").distinct()
    last = lines.agg(F.max("order_ts")).first()[0]
    month = dt.date(last.year, last.month, 1) if last else dt.date(1970, 1, 1)
    before = months_back(month, ahead)
    found = forecasts(units, products if last else products.limit(0), [before, month], ahead)
    tested = F.col("until") == F.lit(before)
    return found.join(units, ["product_code", "month"], "left").select(
        "product_code", F.last_day("month").alias("month_end"), tested.alias("is_backtest"),
        F.when(tested, F.coalesce("units", F.lit(0))).alias("actual_units"), "forecast_units")


def months_back(month: dt.date, n: int) -> dt.date:
    number = month.year * 12 + month.month - 1 - n
    return dt.date(number // 12, number % 12 + 1, 1)
