"""Feature drift: between an earlier and a recent period, and between training and scoring requests.

For every feature, decile edges are taken from the earlier period (one
sketch-based aggregation over all features), each row is placed in a bucket
(missing values get their own bucket), and the population stability index
compares the two periods' bucket shares:

    PSI = sum over buckets of (recent - earlier) * ln(recent / earlier)

A PSI of 0.2 or more is the usual sign that a model should be retrained.
Each task counts its rows' buckets and hands on only the counts, so the work is
one pass over the rows.

Requests are compared with the range and mean of each feature in training. That
profile has one row for each feature, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EPS = 1e-4


def population_stability(df: DataFrame, features: Sequence[str], recent: str = "is_recent", bins: int = 10,
                         threshold: float = 0.2) -> DataFrame:
    """PSI per feature between rows with ``recent`` false and true.

    Columns: position, feature_name, n_earlier, n_recent, psi, drifted.
    """
    probs = [i / bins for i in range(1, bins)]
    early = df.filter(~F.col(recent))
    edges_row = early.agg(*[F.percentile_approx(F.col(f"`{n}`").cast("double"), probs, 10000).alias(f"e{i}")
                            for i, n in enumerate(features)]).first()
    edges = [np.array(sorted(set(e or [])), float) for e in edges_row]
    values = [F.col(f"`{n}`").cast("double").alias(f"v{i}") for i, n in enumerate(features)]

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By feature, bucket (the first one is that of missing values) and period.
        counts = np.zeros((len(edges), bins + 1, 2), np.int64)
        for batch in batches:
            period = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for i, e in enumerate(edges):
                v = batch.column(i + 1).to_numpy(zero_copy_only=False)
                bucket = np.where(np.isnan(v), 0, np.searchsorted(e, v) + 1)
                counts[i] += np.bincount(2 * bucket + period, minlength=2 * (bins + 1)).reshape(-1, 2)
        feature, bucket = np.nonzero(counts.sum(axis=2))
        found = counts[feature, bucket]
        yield pa.RecordBatch.from_arrays([pa.array(feature + 1, pa.int32()), pa.array(bucket, pa.int32()),
                                          pa.array(found[:, 0]), pa.array(found[:, 1])], ["position", "bucket", "n_e", "n_r"])

    names = F.array(*[F.lit(n) for n in features])
    counts = (df.where(F.col(recent).isNotNull()).select(F.col(recent), *values)
              .mapInArrow(count_buckets, "position int, bucket int, n_e long, n_r long")
              .groupBy("position", "bucket").agg(F.sum("n_e").alias("n_e"), F.sum("n_r").alias("n_r"))
              .withColumn("feature_name", F.get(names, F.col("position") - 1)))
    totals = counts.groupBy("position").agg(F.sum("n_e").alias("t_e"), F.sum("n_r").alias("t_r"))
    shares = counts.join(totals, "position").select(
        "position", "feature_name", "t_e", "t_r",
        F.greatest(F.col("n_e") / F.col("t_e"), F.lit(_EPS)).alias("p_e"),
        F.greatest(F.col("n_r") / F.col("t_r"), F.lit(_EPS)).alias("p_r"))
    return (shares.groupBy("position", "feature_name")
            .agg(F.first("t_e").alias("n_earlier"), F.first("t_r").alias("n_recent"),
                 F.sum((F.col("p_r") - F.col("p_e")) * F.log(F.col("p_r") / F.col("p_e"))).alias("psi"))
            .withColumn("drifted", F.col("psi") >= F.lit(threshold))
            .orderBy("position"))


def training_profile(model_input: DataFrame) -> DataFrame:
    """Per feature position (from 0): number, mean, smallest and largest of its known training values."""
    entries = model_input.select(F.posexplode("features").alias("feature", "value"))
    return entries.groupBy("feature").agg(F.count("value").alias("n_training"), F.avg("value").alias("training_mean"),
                                          F.min("value").alias("smallest"), F.max("value").alias("largest"))


def request_drift(aligned: DataFrame, profile: DataFrame, features: Sequence[str]) -> DataFrame:
    """How the values that callers send compare with those that the model was trained on.

    ``aligned`` has each record's values in feature order. Values are compared in
    single precision, as the model sees them. ``share_outside`` is the share of known
    request values outside the training range, its ends included in the range. Means
    and share are missing where there is nothing to compare.
    """
    spark = aligned.sparkSession
    names = spark.createDataFrame(list(enumerate(features)), "feature int, feature_name string")
    # Used twice below. Without this, Spark would work out the whole training table for each use.
    profile = spark.createDataFrame(profile.collect(), profile.schema)
    known = F.broadcast(names.join(profile, "feature", "left"))  # one row a feature
    sent = aligned.select(F.posexplode(F.transform("values", lambda v: v.cast("float"))).alias("feature", "value"))
    outside = (F.col("value") < F.col("smallest")) | (F.col("value") > F.col("largest"))
    compared = sent.join(known.select("feature", "smallest", "largest"), "feature").groupBy("feature").agg(
        F.count("value").alias("n_request"), F.count_if(F.col("value").isNull()).alias("n_request_null"),
        F.avg("value").alias("request_mean"), F.avg(outside.cast("double")).alias("share_outside"))
    return known.join(compared, "feature", "left").select(
        (F.col("feature") + 1).alias("position"), "feature_name",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_request", "n_request_null", "n_training")],
        "request_mean", "training_mean", "share_outside")
