"""Monthly purchase orders for each product, and a replay of the past year under the same rule.

An order placed at the start of a month arrives at the start of the next one. It
fills the stock up to that month's forecast and a reserve that grows with how much
the product's demand varies. Each month's order uses only what was known before it,
so the replay shows how often stock would really have run out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.demand import LEVEL_MONTHS, forecasts, monthly_units, months_back

REPLAYED = 12
_DONE = "array<struct<month: date, demand_units: bigint, stock_units: bigint, short_units: bigint, ordered_units: bigint>>"


def _known_before(units: DataFrame, products: DataFrame, last: dt.date) -> DataFrame:
    """For each product and month: its demand, the month before's, and forecast and spread from earlier months alone."""
    months = [months_back(last, n) for n in range(REPLAYED - 1, -2, -1)]
    ahead = (forecasts(units, products, [months_back(month, 1) for month in months], 2).groupBy("product_code", "until")
             .agg(F.min("month").alias("month"), F.min_by("forecast_units", "month").alias("expected"),
                  F.max_by("forecast_units", "month").alias("next_expected")).drop("until"))
    first = months_back(months[0], LEVEL_MONTHS)
    every_month = F.explode(F.sequence(F.lit(first), F.lit(months[-1]), F.expr("interval 1 month"))).alias("month")
    by_month = Window.partitionBy("product_code").orderBy("month")
    past = (products.select("product_code", every_month).join(units, ["product_code", "month"], "left")
            .withColumn("units", F.greatest(F.coalesce("units", F.lit(0)), F.lit(0)))
            .withColumn("before", F.lag("units").over(by_month))
            .withColumn("spread", F.stddev_samp("units").over(by_month.rowsBetween(-LEVEL_MONTHS, -1))))
    demand = F.when(F.col("month") <= F.lit(last), F.col("units"))
    return past.join(ahead, ["product_code", "month"]).select(
        "product_code", "month", demand.alias("demand"), "before", "spread", "expected", "next_expected")


def _month(so_far: Column, month: Column, reserve: float) -> Column:
    """One more month: what is sold from the stock, and what is ordered for the next month."""
    stock, demand = so_far["stock"], F.coalesce(month["demand"], F.lit(0))
    wanted = month["next_expected"] + F.lit(reserve) * month["spread"]
    ordered = F.greatest(F.ceil(wanted - F.greatest(stock - month["expected"], F.lit(0.0))), F.lit(0))
    short = F.when(month["demand"].isNotNull(), F.greatest(demand - stock, F.lit(0)))
    row = F.struct(month["month"], month["demand"], stock, short, ordered)
    return F.struct((F.greatest(stock - demand, F.lit(0)) + ordered).alias("stock"),
                    F.concat(so_far["done"], F.array(row).cast(_DONE)).alias("done"))


def purchase_orders(lines: DataFrame, reserve: float = 2.0) -> DataFrame:
    """Demand, stock, shortage and order of every product for the last twelve months and the next.

    ``lines`` are clean order lines. The first month starts with the month before's
    units in stock. Demand beyond the stock is lost. ``reserve`` is the stock held
    beyond the forecast, in standard deviations of the product's monthly units.
    No dated line, no rows.
    """
    units = monthly_units(lines).persist()
    products = lines.where(F.col("product_code").isNotNull()).select("product_code").distinct().persist()
    newest = lines.agg(F.max("order_ts")).first()[0]
    last = dt.date(newest.year, newest.month, 1) if newest else dt.date(1970, 1, 1)
    months = _known_before(units, products if newest else products.limit(0), last)
    year = months.groupBy("product_code").agg(F.array_sort(F.collect_list(F.struct(
        "month", "demand", "before", "spread", "expected", "next_expected"))).alias("months"))
    start = F.struct(F.col("months")[0]["before"].alias("stock"), F.array().cast(_DONE).alias("done"))
    replay = F.aggregate("months", start, lambda so_far, month: _month(so_far, month, reserve), lambda end: end["done"])
    return year.select("product_code", F.inline(replay)).select(
        "product_code", F.last_day("month").alias("month_end"), "demand_units", "stock_units", "short_units", "ordered_units")
