"""The features of each customer's next order line, before it exists.

A history feature reads at most the customer's last 90 lines and the last known
values before them. Both are picked with row limits that Spark applies before the
shuffle, so each task sends a bounded number of rows for a customer, however many
lines it has, and nothing is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import nan_to_null
from tillcast.operators.features import customer_stats, with_order_ts
from tillcast.spec import SalesSpec


def _last_lines(rows: DataFrame, key: str, most: int, name: str) -> DataFrame:
    """Each customer's last ``most`` rows, latest first, as an array of (at, value)."""
    latest_first = Window.partitionBy(key).orderBy(F.col("at").desc())
    return (rows.withColumn("back", F.row_number().over(latest_first)).where(F.col("back") <= most)
            .groupBy(key).agg(F.array_sort(F.collect_list(F.struct("back", "at", "value"))).alias(name)))


def next_order_features(lines: DataFrame, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """For each customer name, the history and customer features of one further line that sorts last.

    They equal those of the feature table if such a line, with its amount still
    unknown, were added to ``lines``. Names are compared exactly; lines without one
    are left out. ``n_lines`` counts the lines present.
    """
    dated = with_order_ts(lines, spec)
    # Sorts as the feature table does: by order time, undated lines last, then by row id.
    at = F.struct(F.col(spec.order_ts).isNull(), F.col(spec.order_ts), F.col(spec.row_id))
    rows = dated.where(F.col(spec.key).isNotNull()).select(spec.key, at.alias("at"), nan_to_null(F.col(spec.value)).alias("value"))
    # Of the last known values, at most n - 1 can be less than n lines back.
    known = _last_lines(rows.where(F.col("value").isNotNull()), spec.key, max(spec.growth_periods), "known")
    counts = rows.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_lines"))
    joined = (counts.join(_last_lines(rows, spec.key, spec.lookback, "recent"), spec.key)
              .join(known, spec.key, "left").join(customer_stats(dated, spec), spec.key, "left"))

    def values(most: int) -> Column:
        found = F.slice("recent", 1, most)
        return F.filter(F.transform(found, lambda r: r["value"]), lambda v: v.isNotNull())

    def mean(of: Column) -> Column:
        return F.when(F.size(of) > 0, F.aggregate(of, F.lit(0.0), lambda a, v: a + v) / F.size(of))

    def spread(of: Column) -> Column:
        squares = F.aggregate(F.transform(of, lambda v: (v - mean(of)) * (v - mean(of))), F.lit(0.0), lambda a, v: a + v)
        return F.when(F.size(of) > 1, F.sqrt(squares / (F.size(of) - 1)))

    def growth(n: int) -> Column:
        base = F.filter("known", lambda r: r["at"] <= F.get("recent", F.lit(n - 1))["at"])
        return F.try_divide(F.get("known", F.lit(0))["value"], F.get(base, F.lit(0))["value"]) - F.lit(1.0)

    return joined.select(
        F.col(spec.key).alias("customer_name"), "n_lines",
        *[F.coalesce(F.get("recent", F.lit(n - 1))["value"], F.lit(0.0)).alias(f"lag_{n}") for n in spec.lags],
        mean(values(spec.mean_window - 1)).alias(f"rolling_{spec.mean_window}day_mean"),
        spread(values(spec.std_window - 1)).alias(f"rolling_{spec.std_window}day_std"),
        *[growth(n).alias(f"growth_{n}day") for n in spec.growth_periods],
        *[F.col(c).alias(f"cust_{c.rsplit('_', 1)[1]}") for c in spec.customer_columns])
