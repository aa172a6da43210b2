import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillcast.modeling import trees
from tillcast.plans import training
from tillcast.spec import TreeParams

SMALL = TreeParams(num_trees=20, max_depth=4, learning_rate=0.3)


@pytest.fixture(scope="module")
def ts(spark, tiny_dir):
    return training.training_set(spark, tiny_dir)


def test_training_set_partitions_labelled_rows(spark, tiny_dir, ts):
    labelled = spark.read.parquet(os.path.join(tiny_dir, "order_lines.parquet")).filter(
        F.col("SALES").isNotNull() & ~F.isnan("SALES")).count()
    assert ts.n_train + ts.n_test == labelled == ts.frame.count()
    assert len(ts.manifest) == 27 and len(ts.means) == 27


def test_default_model_learns(spark, tiny_dir):
    row = training.fit_boosted_model(spark, tiny_dir).first()
    assert row.rmse >= row.mae > 0
    assert row.mae < row.baseline_mae / 4


def test_importances_sum_to_one(spark, tiny_dir):
    imp = training.feature_importance(spark, tiny_dir).collect()
    assert len(imp) == 27 and abs(sum(r.importance for r in imp) - 1) < 1e-6
    top = training.top_features(spark, tiny_dir).collect()
    ranked = sorted(imp, key=lambda r: (-r.importance, r.position))[:15]
    assert [r.feature_name for r in top] == [r.feature_name for r in ranked]


def _fit(ts, params=SMALL, **other):
    return trees.fit(ts.binned(), params, range(ts.folds), [training.TEST], **other)


def _test_error(ts, model):
    return training.test_predictions(ts, model).agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]


def test_same_seed_same_model(spark, ts):
    rows = training.model_rows(ts.frame.repartition(3).orderBy(F.rand(5)), ts.manifest).withColumn("part", F.lit(0))
    again = trees.bin_rows(rows, ts.manifest, ts.means)
    first = trees.bin_rows(rows.orderBy("row_id"), ts.manifest, ts.means)
    a, b = (trees.fit(data, SMALL, [0])[0].nodes.to_pandas() for data in (first, again))
    assert a.equals(b)


def test_tasks_that_share_the_rows_grow_the_same_trees(spark, ts, monkeypatch):
    one = _fit(ts)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 500)
    rows = training.model_rows(ts.frame, ts.manifest).withColumn("part", F.when(F.col("is_test"), -1).otherwise(F.col("fold")))
    data = trees.bin_rows(rows, ts.manifest, ts.means, trains=F.col("part") >= 0)
    assert data.tasks > 1
    model, errors = trees.fit(data, SMALL, range(ts.folds), [-1])
    assert errors == pytest.approx(one[1], rel=1e-6)
    assert model.nodes.column("n_rows") == one[0].nodes.column("n_rows")


@pytest.mark.parametrize("forest", [False, True])
def test_errors_after_each_tree_match_shorter_fits(spark, ts, forest):
    model, errors = _fit(ts, forest=forest)
    short = _fit(ts, TreeParams(10, 4, 0.3), forest=forest)[0]
    assert len(errors) == 20
    assert errors[9] == pytest.approx(_test_error(ts, short), rel=1e-9)
    assert errors[-1] == pytest.approx(_test_error(ts, model), rel=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replayed_trees_give_their_leaves(spark, data_root, folder):
    """Every row is sent down the written nodes one tree after the other, in plain Python."""
    from tillcast.plans import preparation
    data_dir = os.path.join(data_root, folder)
    names = {r.feature_name: r.position - 1 for r in preparation.feature_manifest(spark, data_dir).collect()}
    rows = preparation.model_input_table(spark, data_dir).collect()
    grown = {}
    for n in training.missing_aware_trees(spark, data_dir, TreeParams(8, 5, 0.1)).collect():
        grown.setdefault(n.tree, {})[n.node] = n
    assert sorted(grown) == list(range(8))
    guess = [sum(r.label for r in rows) / len(rows)] * len(rows)
    lost = sum(abs(r.label - g) for r, g in zip(rows, guess))
    used_missing = False
    for tree in range(8):
        nodes, seen, left_over = grown[tree], {}, {}
        for i, r in enumerate(rows):
            at = 0
            while True:
                n = nodes[at]
                seen[at] = seen.get(at, 0) + 1
                if n.leaf_value is not None:
                    break
                x = r.features[names[n.feature_name]]
                used_missing |= x is None
                at = n.left_node if (n.missing_left if x is None else x < n.threshold) else n.right_node
            left_over.setdefault(at, []).append((i, r.label - guess[i]))
        assert seen == {k: n.n_rows for k, n in nodes.items()}
        for at, mine in left_over.items():
            assert nodes[at].leaf_value == pytest.approx(0.1 * sum(e for _, e in mine) / (len(mine) + 1), rel=1e-6, abs=1e-6)
            for i, _ in mine:
                guess[i] += nodes[at].leaf_value
    assert used_missing
    assert sum(abs(r.label - g) for r, g in zip(rows, guess)) < lost


def test_missing_values_learn_the_better_side(spark):
    """Made-up rows whose label depends on whether the feature is missing."""
    rows = [(i, 0, 10.0 if i % 3 == 0 else float(i % 3), [None if i % 3 == 0 else float(i % 3)]) for i in range(300)]
    frame = spark.createDataFrame(rows, "row_id long, part int, label double, features array<float>")
    model = trees.fit(trees.bin_rows(frame, ["x"], None), TreeParams(40, 3, 0.5), [0])[0]
    asked = spark.createDataFrame([(None,), (1.0,), (2.0,)], "x double")
    assert [r.prediction for r in model.transform(asked).collect()] == pytest.approx([10, 1, 2], abs=0.1)


def test_a_feature_without_values_is_never_used(spark):
    rows = [(i, 0, float(i % 2), [None, float(i % 2)]) for i in range(50)]
    frame = spark.createDataFrame(rows, "row_id long, part int, label double, features array<float>")
    model = trees.fit(trees.bin_rows(frame, ["empty", "x"], None), SMALL, [0])[0]
    assert model.importances() == [0.0, pytest.approx(1.0)]


def test_cross_validation_shares_fits_exactly(spark, ts):
    cands = [training.Candidate(6, 3, 0.3), training.Candidate(3, 3, 0.3), training.Candidate(4, 2, 0.5)]
    got = trees.cross_validate(ts.binned(), cands, ts.folds)
    for c, score in zip(cands, got):
        params = TreeParams(c.num_trees, c.max_depth, c.learning_rate)
        errors = [trees.fit(ts.binned(), params, [g for g in range(5) if g != f], [f])[1][-1] for f in range(5)]
        assert score == pytest.approx(sum(errors) / 5, rel=1e-9)


def test_training_report_tables(spark, tiny_dir, tmp_path):
    grid = training.GridSpec(num_trees=(3, 6), max_depth=(2,), learning_rate=(0.3,), folds=2)
    report = training.build_training_report(spark, tiny_dir, grid=grid)
    v = report.values
    assert v["rmse"] >= v["mae"] > 0 and v["best_num_trees"] in (3, 6) and v["best_max_depth"] == 2
    assert v["n_train"] + v["n_test"] == report.model.transform(
        training.training_set(spark, tiny_dir).frame).count()
    worst = report.worst_predictions.collect()
    assert [r.rank for r in worst] == list(range(1, 11))
    assert all(worst[i].error >= worst[i + 1].error for i in range(9))
    assert report.top_features.count() == 15
    weeks = report.weekly_error.collect()
    assert sum(r.n_rows for r in weeks) <= v["n_test"]
    training.write_report(report, str(tmp_path / "report"))
    assert spark.read.parquet(str(tmp_path / "report" / "metrics")).count() == 8


def _folder_with(lines, folder):
    lines.write.parquet(f"{folder}/order_lines.parquet", mode="overwrite")
    return str(folder)


def test_retraining_follows_the_table(spark, tiny_dir, tmp_path):
    grid = training.GridSpec(num_trees=(3,), max_depth=(2,), learning_rate=(0.3,), folds=2)
    lines = spark.read.parquet(os.path.join(tiny_dir, "order_lines.parquet"))
    labelled = F.count_if(F.col("SALES").isNotNull() & ~F.isnan("SALES"))
    models = []
    for part in (lines, lines.where("row_id % 2 = 0")):
        folder = _folder_with(part, tmp_path)
        row = training.retrain(spark, folder, grid).first()
        assert row.n_rows_read == part.count() and row.complete
        assert row.n_rows_trained == part.agg(labelled).first()[0]
        models.append(training.model_store(spark, folder).load(row.version).model.nodes.to_pandas())
    assert not models[0].equals(models[1])


def test_gate_compares_with_the_version_in_use(spark, tiny_dir, tmp_path):
    grid = training.GridSpec(num_trees=(3,), max_depth=(2,), learning_rate=(0.3,), folds=2)
    folder = _folder_with(spark.read.parquet(os.path.join(tiny_dir, "order_lines.parquet")), tmp_path)
    weak = training.model_quality_gate(spark, folder, TreeParams(2, 2, 0.1)).first()
    assert weak.current_mae is None and weak.promoted
    training.refit_full(spark, folder, grid)
    better = training.model_quality_gate(spark, folder, SMALL).first()
    assert better.current_mae == pytest.approx(weak.new_mae) and better.promoted
    worse = training.model_quality_gate(spark, folder, TreeParams(1, 1, 0.1)).first()
    assert worse.new_mae > worse.current_mae and not worse.promoted
