"""Feature, split and model-input jobs over an order-lines table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import cleaning
from tillcast.operators import features as feat
from tillcast.operators import model_input as mi
from tillcast.operators import next_order
from tillcast.operators import splits
from tillcast.sources.csv_exports import parse_export_lines
from tillcast.sources.tables import csv_exports, order_lines
from tillcast.spec import SalesSpec


def feature_table(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Every order line with its order time and the 19 derived features."""
    return feat.feature_table(order_lines(spark, data_dir), spec)


def customer_stats(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Mean, exact median, max, min and sample std of sales per customer."""
    return feat.customer_stats(order_lines(spark, data_dir), spec)


def feature_manifest(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """The ordered feature names a model of the order table is trained on."""
    return mi.manifest_frame(spark, mi.feature_manifest(order_lines(spark, data_dir).schema, spec))


def model_input_table(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Labelled lines as (row_id, label, features array<float>) in manifest order."""
    lines = order_lines(spark, data_dir)
    manifest = mi.feature_manifest(lines.schema, spec)
    return mi.model_input_table(feat.feature_table(lines, spec, columns=manifest), manifest, spec)


def impute_feature_means(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Model input with each missing feature replaced by its column mean."""
    table = model_input_table(spark, data_dir, spec).persist()
    means = mi.feature_means(table, len(mi.feature_manifest(order_lines(spark, data_dir).schema, spec)))
    return mi.impute_feature_means(table, means)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, partition-independent 80/20 split of the labelled lines."""
    return splits.holdout_split(order_lines(spark, data_dir)).select("row_id", "is_test")


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds over the training lines of the holdout split."""
    train = splits.holdout_split(order_lines(spark, data_dir)).filter(~F.col("is_test"))
    return splits.cv_folds(train).select("row_id", "fold")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fifth of the labelled, dated lines as the test set."""
    dated = feat.with_order_ts(order_lines(spark, data_dir))
    return splits.chronological_split(dated.select("row_id", "order_ts", "SALES")).select("row_id", "order_ts", "is_test")


def leak_free_feature_table(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec()) -> DataFrame:
    """Forecasting features: history up to the previous line, customer
    statistics from the chronological training lines only."""
    lines = feat.with_order_ts(order_lines(spark, data_dir))
    train_ids = splits.chronological_split(lines.select("row_id", "order_ts", "SALES")).filter(~F.col("is_test")).select("row_id")
    return feat.leak_free_features(lines.drop("order_ts"), spec, train_ids)


def parse_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines as typed order rows, with broken lines marked by reason."""
    return parse_export_lines(csv_exports(spark, data_dir))


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line once, with dates read and one spelling for each customer."""
    return cleaning.clean_order_lines(order_lines(spark, data_dir))


def next_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a caller must send to have each customer's next order line scored."""
    return next_order.next_order_features(order_lines(spark, data_dir))
