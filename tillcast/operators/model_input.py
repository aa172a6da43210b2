"""From the feature table to model input: manifest, label and ordered features.

The manifest is the ordered list of feature names. It is derived from the
source columns (every numeric column that is not the label, the row id or a
descriptive column) followed by the derived features, and it is saved with
the model so that scoring lines values up by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.numeric import nan_to_null
from tillcast.spec import SalesSpec


def feature_manifest(schema: T.StructType, spec: SalesSpec = SalesSpec()) -> list[str]:
    """Ordered feature names for a source table schema."""
    excluded = {spec.row_id, spec.value, *spec.dropped, *spec.derived_columns}
    source = [f.name for f in schema.fields
              if isinstance(f.dataType, T.NumericType) and f.name not in excluded]
    return [*source, *spec.derived_columns]


def manifest_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature_name string")


def model_input_table(features: DataFrame, manifest: list[str], spec: SalesSpec = SalesSpec(),
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows as (row_id, label, features array<float>) in manifest order.

    A missing feature stays NULL; the list always has one entry per name.
    ``carry`` names extra columns to keep after the features.
    """
    label = nan_to_null(F.col(spec.value))
    # Only these can hold NaN. Needless checks would make the generated code too long to be compiled.
    fractional = {f.name for f in features.schema if isinstance(f.dataType, T.FractionalType)}
    values = [(nan_to_null(F.col(f"`{n}`")) if n in fractional else F.col(f"`{n}`")).cast("double").cast("float")
              for n in manifest]
    return (features.filter(label.isNotNull())
            .select(spec.row_id, label.cast("double").alias("label"), F.array(*values).alias("features"), *carry))


def feature_means(model_input: DataFrame, width: int) -> list[float]:
    """Mean of every feature position over its non-missing values; 0 when none.

    One aggregation combined map-side; only ``width`` numbers reach the driver.
    """
    row = model_input.agg(*[F.avg(F.col("features")[i].cast("double")).alias(f"m{i}")
                            for i in range(width)]).first()
    return [0.0 if row[i] is None else float(row[i]) for i in range(width)]


def impute_feature_means(model_input: DataFrame, means: list[float]) -> DataFrame:
    """Replace each missing feature by its position's mean, in double precision."""
    lit_means = F.array(*[F.lit(m).cast("double") for m in means])
    filled = F.transform("features", lambda x, i: F.coalesce(x.cast("double"), lit_means[i]))
    return model_input.select("row_id", filled.alias("features"))


def feature_columns(model_input: DataFrame, manifest: list[str], source: str = "features") -> DataFrame:
    """Unpack an ordered feature list back into one float column per name."""
    keep = [c for c in model_input.columns if c != source]
    return model_input.select(*keep, *[F.col(source)[i].cast("float").alias(n) for i, n in enumerate(manifest)])
