"""Outlier fences: percentile bounds per measure, and clipping to them.

Fences come from one aggregation of percentile sketches (combined map-side,
so a hot key or a huge table costs one pass); rows are never dropped, values
beyond a fence are only counted or clipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import nan_to_null


def outlier_fences(df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99,
                   accuracy: int = 10000) -> DataFrame:
    """Per column: the lower and upper percentile fences and counts beyond them.

    Columns: column_name, n_values, lower_fence, upper_fence, n_below, n_above.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(f"`{c}`").cast("double"))
        aggs += [F.percentile_approx(v, [lower, upper], accuracy).alias(f"q{i}"), F.count(v).alias(f"n{i}")]
    fences = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(columns):
        q = fences[f"q{i}"] or [None, None]
        rows.append((c, int(fences[f"n{i}"]), q[0], q[1]))
    bounds = {c: (lo, hi) for c, _, lo, hi in rows}
    counts = df.agg(*[
        agg for c in columns for agg in (
            F.count_if(nan_to_null(F.col(f"`{c}`").cast("double")) < F.lit(bounds[c][0])).alias(f"{c}_below"),
            F.count_if(nan_to_null(F.col(f"`{c}`").cast("double")) > F.lit(bounds[c][1])).alias(f"{c}_above"))
    ]).first()
    out = [(c, n, lo, hi, int(counts[f"{c}_below"]), int(counts[f"{c}_above"])) for c, n, lo, hi in rows]
    return df.sparkSession.createDataFrame(
        out, "column_name string, n_values bigint, lower_fence double, upper_fence double, "
             "n_below bigint, n_above bigint")


def clip_to_fences(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Clip each fenced column to its [lower, upper] fence; NULL stays NULL."""
    out = df
    for r in fences.collect():
        c = F.col(f"`{r.column_name}`")
        out = out.withColumn(r.column_name, F.when(c.isNull(), c).otherwise(
            F.least(F.greatest(c.cast("double"), F.lit(r.lower_fence)), F.lit(r.upper_fence))))
    return out
