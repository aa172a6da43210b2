"""Request-log jobs: validation, records, alignment, coverage and stand-in responses.

The manifest is derived from the order table's columns in the same folder, so
requests are checked against exactly the names a model of that table uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import drift
from tillcast.operators import requests as rq
from tillcast.operators.model_input import feature_manifest
from tillcast.plans.preparation import model_input_table
from tillcast.session import new_run_dir
from tillcast.sources.tables import order_lines, request_log
from tillcast.spec import SalesSpec


def _manifest(spark: SparkSession, data_dir: str) -> list[str]:
    return feature_manifest(order_lines(spark, data_dir).schema, SalesSpec())


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    manifest = _manifest(spark, data_dir)
    return rq.parse_requests(request_log(spark, data_dir), manifest), manifest


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each distinct request, with the reason.

    The outcome is written once to a run folder; the rejected requests and
    their reasons are written beside it as a side table for follow-up.
    """
    parsed, _ = _parsed(spark, data_dir)
    folder = new_run_dir(spark, "requests")
    rq.request_validation(parsed).write.mode("overwrite").parquet(os.path.join(folder, "validation"))
    outcome = spark.read.parquet(os.path.join(folder, "validation"))
    (outcome.filter(F.col("status") == "rejected").select("request_id", "reason")
     .write.mode("overwrite").parquet(os.path.join(folder, "rejected")))
    return outcome


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of accepted requests with their sorted keys."""
    parsed, _ = _parsed(spark, data_dir)
    return rq.request_records(parsed)


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's values in manifest order, absent-from-request names as 0."""
    parsed, manifest = _parsed(spark, data_dir)
    return rq.align_request_features(parsed, manifest)


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request: record count, matched names, unknown keys."""
    parsed, manifest = _parsed(spark, data_dir)
    return rq.request_feature_coverage(parsed, manifest)


def prediction_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response bodies of accepted requests from the stand-in predictor."""
    parsed, manifest = _parsed(spark, data_dir)
    return rq.stand_in_responses(parsed, manifest)


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that callers send, compared with the training values of each feature."""
    parsed, manifest = _parsed(spark, data_dir)
    profile = drift.training_profile(model_input_table(spark, data_dir))
    return drift.request_drift(rq.align_request_features(parsed, manifest), profile, manifest)
