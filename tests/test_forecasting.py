import math
import random

import numpy as np
import pandas as pd

from tillcast.operators.drift import population_stability


def test_population_stability(spark):
    # Made-up feature values: "same" keeps its distribution, "moved" shifts.
    rng = random.Random(3)
    rows = [(i >= 2000, rng.gauss(0, 1), rng.gauss(3 if i >= 2000 else 0, 1)) for i in range(2500)]
    rows += [(True, None, float("nan"))] * 5
    df = spark.createDataFrame(rows, "is_recent boolean, same double, moved double")
    out = {r.feature_name: r for r in population_stability(df, ["same", "moved"]).collect()}
    assert out["same"].psi < 0.1 and not out["same"].drifted
    assert out["moved"].psi > 1.0 and out["moved"].drifted
    assert (out["same"].n_earlier, out["same"].n_recent) == (2000, 505)


def test_drift_counts_buckets_where_the_rows_are(spark):
    """Rows aren't multiplied by the number of features, and edges belong to the bucket below."""
    df = spark.createDataFrame([(i % 2 == 1, float(i // 2 % 4)) for i in range(80)], "is_recent boolean, x double")
    found = population_stability(df, ["x"])
    assert "Generate" not in found._jdf.queryExecution().toString()
    row = found.first()
    assert (row.n_earlier, row.n_recent, row.drifted) == (40, 40, False) and row.psi == 0
