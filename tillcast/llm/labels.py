"""Bounded training samples of labelled documents, and the shared form of classifier reports."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.common import settled, ship_package
from tillcast.operators.sizing import broadcast_if_small


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, by a hash of their id, so that reruns agree."""
    return rows.orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id").limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Whole texts and labels of at most ``most`` labelled documents that aren't held out."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    some = sample(known.select("doc_id", F.col(label).cast("int").alias("label")).distinct(), most)
    return settled(docs.select("doc_id", "text").join(broadcast_if_small(settled(some)), "doc_id"))


def text_score(df: DataFrame, score: Callable[[pa.Array], pa.Array]) -> Column:
    """``score`` of the text column, computed on Arrow batches; null texts count as empty."""
    ship_package(df.sparkSession)
    return F.arrow_udf(score, "double")(F.coalesce("text", F.lit("")))


def report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
