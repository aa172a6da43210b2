import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark import BarrierTaskContext
from pyspark.sql import functions as F

from tillcast.modeling import growing, trees
from tillcast.modeling.exchange import Exchange
from tillcast.plans import training
from tillcast.session import hadoop_path, new_run_dir, ship_package


def _grown(forest, rows=6000, seed=3):
    rng = np.random.default_rng(seed)
    edges = np.array([2, 9, 40, 61, 61])
    codes = np.stack([rng.integers(0, e + 1, rows) for e in edges], axis=1).astype(np.uint8)
    codes[rng.random(codes.shape) < 0.1] = 63
    label = codes[:, 1] * 3.0 + (codes[:, 3] == 63) * 50 + rng.normal(0, 1, rows)
    how = growing.Growth(5, 5, 0.3, 42, 64, forest)
    return codes, label, growing.Grower(codes, label, rng.random(rows) < 0.8, edges, how, lambda x: x, 0).ensemble()


@pytest.mark.parametrize("forest", [False, True])
def test_joint_counting_gives_the_same_trees(monkeypatch, forest):
    monkeypatch.setattr(growing, "FEW_ROWS", 1 << 30)
    plain = _grown(forest)[2]
    monkeypatch.setattr(growing, "FEW_ROWS", 0)
    joint = _grown(forest)[2]
    for a, b in zip(plain[2], joint[2], strict=True):
        assert all(np.array_equal(getattr(a, n), getattr(b, n), equal_nan=n == "value") for n in vars(a))
    assert np.array_equal(plain[3], joint[3])


@pytest.mark.parametrize("forest", [False, True])
def test_wide_levels_give_the_same_trees(monkeypatch, forest):
    """Levels with many nodes look up each row's split instead of comparing whole columns."""
    monkeypatch.setattr(growing, "FEW_NODES", 1 << 30)
    compared = _grown(forest)[2]
    monkeypatch.setattr(growing, "FEW_NODES", 0)
    looked_up = _grown(forest)[2]
    for a, b in zip(compared[2], looked_up[2], strict=True):
        assert all(np.array_equal(getattr(a, n), getattr(b, n), equal_nan=n == "value") for n in vars(a))
    assert np.array_equal(compared[3], looked_up[3])


def test_each_feature_lies_in_one_piece():
    """Splits compare whole columns, which takes many times longer where values lie apart."""
    codes = np.random.default_rng(1).integers(0, 5, (1000, 3)).astype(np.uint8)
    how = growing.Growth(1, 3, 0.1, 42, 64)
    grower = growing.Grower(codes, np.arange(1000.0), np.arange(1000) % 5 > 0, np.full(3, 4), how, lambda x: x, 0)
    assert grower.codes.flags.c_contiguous
    assert np.array_equal(grower.codes.T, codes[grower.order])


@pytest.mark.parametrize("reachable", [True, False])
def test_tasks_add_up_arrays_without_a_wait(spark, reachable):
    ship_package(spark)
    place, files = hadoop_path(spark, new_run_dir(spark, "exchanges"))
    folder, times = (place.toString().replace("file:/", "/", 1), 20) if reachable else ("nowhere://at/all", 2)

    def add(_):
        exchange = Exchange(BarrierTaskContext.get(), folder)
        begun = time.time()
        sums = [exchange.add_up(np.array([[exchange.share + 1.0, i]])).tolist() for i in range(times)]
        return [(sums, time.time() - begun)]

    found = spark.sparkContext.parallelize(range(3), 3).barrier().mapPartitions(add).collect()
    files.delete(place, True)
    assert all(sums == [[[6.0, 3.0 * i]] for i in range(times)] for sums, _ in found)
    if reachable:
        assert max(took for _, took in found) < 10


def test_searches_keep_each_fit_in_one_task(spark, tiny_dir, monkeypatch):
    ts = training.training_set(spark, tiny_dir)
    candidates = [trees.Candidate(4, 3, 0.3)]
    want = trees.cross_validate(ts.binned(), candidates, ts.folds)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 500)
    ts.fits.pop("binned")
    data = ts.binned()
    assert data.tasks > data.search_tasks == 1
    assert trees.cross_validate(data, candidates, ts.folds) == pytest.approx(want, rel=1e-9)
    ts.fits.pop("binned")


def test_a_single_fit_spreads_over_several_tasks(spark):
    rows = spark.range(450_000).select(F.col("id").alias("row_id"), F.lit(0).alias("part"), F.col("id").alias("label"),
                                       F.array(F.col("id").cast("float")).alias("features"))
    assert trees.bin_rows(rows, ["a"], None).tasks == 3


def _binned(spark, partitions):
    rows = spark.range(6000).select(F.col("id").alias("row_id"), F.lit(0).alias("part"), F.col("id").alias("label"), F.array(
        F.when(F.col("id") % 3 > 0, F.col("id").cast("float")), F.lit(None).cast("float")).alias("features"))
    return trees.bin_rows(rows.repartition(partitions), ["a", "b"], None)


def test_bin_edges_are_quantiles_however_the_rows_lie(spark):
    known = np.array([i for i in range(6000) if i % 3], np.float32)
    exact = known[np.ceil(trees._shares(64) * len(known)).astype(int) - 1]
    for partitions in (1, 7):
        edges = _binned(spark, partitions).edges
        assert edges[0].tolist() == [*exact[exact > known[0]].tolist(), np.nextafter(known[-1], np.float32(np.inf))]
        assert not len(edges[1])


def test_tasks_pass_on_few_values_for_bin_edges(spark):
    """Each task merges bounded summaries: half a million rows still give quantiles within one in ten thousand."""
    rows = spark.range(0, 500_000, 1, 3).select(F.array(F.col("id").cast("float")).alias("features"))
    inner = trees._edges(rows, 1, 64, None)[0][:-1]
    assert np.abs(inner / 500_000 - trees._shares(64)).max() <= 1e-4


def test_scores_follow_the_nodes():
    rng = np.random.default_rng(5)
    codes, _, (_, _, grown, _) = _grown(False)
    batches = [trees._batch(i, np.arange(len(t.feature)), t.rows, t.feature, t.bin + 0.5, t.missing_left, t.left, t.right,
                            t.value, t.gain) for i, t in enumerate(grown)]
    x = np.where(codes == 63, np.nan, codes).astype(np.float32)[rng.integers(0, len(codes), 5000)]
    want = []
    for row in x[:300]:
        total = 0.0
        for t in grown:
            node = 0
            while t.feature[node] != growing.LEAF:
                v = row[t.feature[node]]
                to_left = t.missing_left[node] if np.isnan(v) else v < t.bin[node] + 0.5
                node = t.left[node] if to_left else t.right[node]
            total += t.value[node]
        want.append(total)
    model = trees.TreeModel(list("abcde"), None, pa.Table.from_batches(batches))
    assert model.scorer()(np.ascontiguousarray(x.T))[:300].tolist() == want
