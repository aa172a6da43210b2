"""Train/test and cross-validation splits that do not depend on partitioning.

Membership is a hash of the seed and the row id, so the same rows are held
out on any cluster, in any row order and on every rerun. Different salts keep
the holdout and the folds independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import nan_to_null
from tillcast.operators.ordered import POS, global_positions


def hash_unit(row_id: Column, seed: int, salt: str) -> Column:
    """A uniform value in [0, 1) from md5 of salt, seed and row id."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), row_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def labelled(df: DataFrame, value: str = "SALES") -> DataFrame:
    """Rows whose label is neither NULL nor NaN."""
    return df.filter(nan_to_null(F.col(value)).isNotNull())


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, row_id: str = "row_id",
                  value: str = "SALES") -> DataFrame:
    """Add ``is_test`` to the labelled rows: a seeded random 80/20 split."""
    return labelled(df, value).withColumn(
        "is_test", hash_unit(F.col(row_id), seed, "holdout") < F.lit(float(test_fraction)))


def cv_folds(df: DataFrame, folds: int = 5, seed: int = 42, row_id: str = "row_id") -> DataFrame:
    """Add ``fold`` in 0 .. folds-1, independent of the holdout membership."""
    return df.withColumn("fold", F.floor(hash_unit(F.col(row_id), seed, "fold") * folds).cast("int"))


def chronological_split(df: DataFrame, test_fraction: float = 0.2, ts: str = "order_ts", row_id: str = "row_id",
                        value: str = "SALES", partitions: int | None = None) -> DataFrame:
    """Add ``is_test``: the latest ``ceil(test_fraction * n)`` labelled, dated rows.

    Rows are ordered by time, then row id, through a distributed global sort;
    only the row count reaches the driver.
    """
    rows = labelled(df, value).filter(F.col(ts).isNotNull())
    positioned = global_positions(rows, [F.col(ts), F.col(row_id)], partitions)
    n = positioned.count()
    cut = n - math.ceil(test_fraction * n)
    return positioned.withColumn("is_test", F.col(POS) >= F.lit(cut)).drop(POS)
