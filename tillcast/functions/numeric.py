"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that averages and maxima skip it as pandas does."""
    return F.when(~F.isnan(c), c)


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """NULL, or NaN for floating columns."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
