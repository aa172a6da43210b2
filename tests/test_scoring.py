import json
import os
import shutil
import tempfile

import numpy as np
import pytest
from tillcast.plans import preparation


def _answers(df):
    return {r.request_id: (r.status, r.reason, r.n_records, r.n_matched, r.predictions) for r in df.collect()}


def test_missing_features_become_their_means(spark, odd_dir):
    before = {r.row_id: r.features for r in preparation.model_input_table(spark, odd_dir).collect()}
    means = np.nanmean(np.array(list(before.values()), float), axis=0)
    after = {r.row_id: r.features for r in preparation.impute_feature_means(spark, odd_dir).collect()}
    assert after.keys() == before.keys() and any(None in features for features in before.values())
    for row_id, features in before.items():
        assert after[row_id] == pytest.approx([m if x is None else x for x, m in zip(features, means)], rel=1e-9)
