"""Each order line once, whatever was loaded again, and its totals by month.

A line is an order number with a line number. It may be loaded several times, a
larger row id being later, and a later load may lack values or write them
differently. Each column on its own takes its value from the latest load that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import month_end, parse_order_ts
from tillcast.functions.numeric import nan_to_null

# Exact sums, so that taking a line out again leaves no rounding error.
AMOUNT = "decimal(38,10)"


def customer_key(name: Column) -> Column:
    """One spelling for a customer: no outer spaces, lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def readable_lines(loads: DataFrame) -> DataFrame:
    """The loads with their values read: missing, unreadable and NaN values are NULL, other text is kept."""
    return loads.select(
        "row_id", F.col("ORDERNUMBER").alias("order_number"), F.col("ORDERLINENUMBER").alias("order_line_number"),
        parse_order_ts("ORDERDATE").alias("order_ts"), customer_key(F.col("CUSTOMERNAME")).alias("customer_key"),
        F.col("COUNTRY").alias("country"), F.col("TERRITORY").alias("territory"),
        F.col("PRODUCTLINE").alias("product_line"), F.col("PRODUCTCODE").alias("product_code"),
        F.col("STATUS").alias("status"), F.col("QUANTITYORDERED").alias("quantity"),
        nan_to_null(F.col("PRICEEACH")).alias("unit_price"), nan_to_null(F.col("SALES")).alias("order_value"))


def clean_order_lines(loads: DataFrame) -> DataFrame:
    """One row for each order line, with the number of its loads and the latest known value of each column.

    No line is left out. Loading a line's latest row again changes only ``n_loads``.
    """
    keys = ("order_number", "order_line_number")
    rows = readable_lines(loads)
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("row_id", c)))[c].alias(c)
              for c in rows.columns if c not in ("row_id", *keys)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_loads"), *latest)


def order_totals(lines: DataFrame) -> DataFrame:
    """Clean lines by calendar month and product line; undated lines and those without a product line have rows too."""
    return lines.groupBy(month_end(F.col("order_ts")).alias("month_end"), "product_line").agg(
        F.count(F.lit(1)).alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("order_value").cast(AMOUNT)), F.lit(0)).cast("double").alias("order_value"))
