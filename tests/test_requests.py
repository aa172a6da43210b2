import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_requests as br
from tillcast.operators.drift import request_drift as request_drift_of, training_profile
from tillcast.operators.model_input import feature_manifest
from tillcast.plans.preparation import model_input_table
from tillcast.plans.requests import request_drift

MANIFEST = ["a", "b", "c"]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_request_drift_matches_brute_force(spark, tiny_dir, odd_dir, folder):
    data = tiny_dir if folder == "tiny" else odd_dir
    manifest = feature_manifest(spark.read.parquet(os.path.join(data, "order_lines.parquet")).schema)
    log = pd.read_parquet(os.path.join(data, "request_log.parquet")).drop_duplicates("request_id")
    records = [values for payload in log.payload for reason, found in [br.validate(payload, manifest)] if reason is None
               for values in br.align(found, manifest)]
    sent = np.array(records, float).astype("float32").astype(float)
    trained = np.array([r.features for r in model_input_table(spark, data).collect()], float)
    rows = request_drift(spark, data).orderBy("position").collect()
    assert [r.feature_name for r in rows] == manifest and [r.position for r in rows] == list(range(1, 28))
    for r, values, known in zip(rows, sent.T, trained.T):
        n_null = int(np.isnan(values).sum())
        values, known = values[~np.isnan(values)], known[~np.isnan(known)]
        assert (r.n_request, r.n_request_null, r.n_training) == (len(values), n_null, len(known))
        assert r.request_mean == pytest.approx(values.mean(), rel=1e-9)
        assert r.training_mean == pytest.approx(known.mean(), rel=1e-9)
        assert r.share_outside == pytest.approx(((values < known.min()) | (values > known.max())).mean())


def test_drift_without_requests_or_training_rows(spark):
    aligned = spark.createDataFrame([([1.0, None],)], "values array<double>")
    nothing = spark.createDataFrame([], "features array<float>")
    rows = request_drift_of(aligned, training_profile(nothing), ["a", "b"]).orderBy("position").collect()
    assert [tuple(r)[2:] for r in rows] == [(1, 0, 0, 1.0, None, None), (0, 1, 0, None, None, None)]


def test_request_drift_reads_the_training_values_once(spark):
    """Two features, one of them without training values; made-up requests have values of the first."""
    training = spark.range(1, 4).select(F.array(F.col("id").cast("float"), F.lit(None).cast("float")).alias("features"))
    aligned = spark.createDataFrame([(1, 0, [2.0, None]), (1, 1, [9.0, None])], "request_id long, position int, values array<double>")
    drift = request_drift_of(aligned, training_profile(training), ["a", "b"])
    assert drift._jdf.queryExecution().optimizedPlan().toString().count("Range (") <= 1
    assert sorted(map(tuple, drift.collect())) == [(1, "a", 2, 0, 3, 5.5, 2.0, 0.5), (2, "b", 0, 2, 0, None, None, None)]
