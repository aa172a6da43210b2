"""Boosted regression trees and random forests over large tables, and the models they give.

Rows are binned once to one byte a value and kept in the shared checkpoint
folder. A fit reads them in one stage whose tasks grow the trees together: the
rows stay where they are, and only histograms are exchanged (see ``growing`` and
``exchange``).
A single fit spreads over the cluster. The fits of a parameter search run side by
side on as few tasks as hold their rows, so a search takes about as long as its
work divided by the cores. A lost executor restarts the fits
that used it, not the search.

As every tree of a boosted model only adds to the earlier ones, one fit gives the
errors of all shorter models too. A fit with several tasks is a barrier stage,
which needs all its tasks to run at once and doesn't work with dynamic allocation.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.modeling.exchange import Exchange
from tillcast.modeling.growing import LEAF, Grower, Growth
from tillcast.session import hadoop_path, new_run_dir, ship_package, work_dir
from tillcast.spec import TreeParams

ROWS_PER_TASK = 200_000
SEARCH_ROWS_PER_TASK = 4_000_000
MOST_TASKS = 64
QUANTILE_ROWS = 1_000_000
QUANTILE_POINTS = 50_000
SCORED_AT_ONCE = 1 << 12

NODES = ("tree int, node int, n_rows long, feature int, threshold double, missing_left boolean, "
         "left_node int, right_node int, leaf_value double, gain double")


@dataclass(frozen=True)
class TreeModel:
    """An ensemble and the features it reads, in order.

    A prediction is the sum of one leaf value of each tree; the mean label is a
    tree of its own, numbered -1. Missing features take ``fill``, or without it
    the side that each split learned for them.
    """

    names: list[str]
    fill: list[float] | None
    nodes: pa.Table

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Predictions for single-precision features (missing: NaN), one array a feature."""
        column = {n: self.nodes.column(n).to_pylist() for n in self.nodes.column_names}
        roots = [i for i, node in enumerate(column["node"]) if node == 0]
        feature, missing_left, value = column["feature"], column["missing_left"], column["leaf_value"]
        threshold = np.array(column["threshold"], np.float32)
        fill = None if self.fill is None else np.array(self.fill, np.float32)[:, None]

        def below(x: np.ndarray, root: int, node: int) -> np.ndarray | float:
            f = feature[node]
            if f == LEAF:
                return value[node]
            # No comparison with a missing value holds.
            to_left = ~(x[f] >= threshold[node]) if missing_left[node] else x[f] < threshold[node]
            left, right = (below(x, root, root + column[side][node]) for side in ("left_node", "right_node"))
            return np.where(to_left, left, right)

        def score(x: np.ndarray) -> np.ndarray:
            out = np.zeros(x.shape[1])
            for start in range(0, len(out), SCORED_AT_ONCE):
                part = np.ascontiguousarray(x[:, start:start + SCORED_AT_ONCE])
                if fill is not None:
                    part = np.where(np.isnan(part), fill, part)
                for root in roots:
                    out[start:start + SCORED_AT_ONCE] += below(part, root, root)
            return out

        return score

    def transform(self, df: DataFrame) -> DataFrame:
        """``df``, which has a column for each feature, with ``prediction``."""
        ship_package(df.sparkSession)
        score = self.scorer()

        def predict(*columns: pa.Array) -> pa.Array:
            x = np.empty((len(columns), len(columns[0])), np.float32)
            for i, c in enumerate(columns):
                x[i] = c.to_numpy(zero_copy_only=False)
            return pa.array(score(x))

        features = [F.col(_quote(n)).cast("float") for n in self.names]
        return df.withColumn("prediction", F.arrow_udf(predict, "double")(*features))

    def importances(self) -> list[float]:
        """Each feature's share of the error that all splits took away."""
        feature, gain = self.nodes.column("feature").to_numpy(), self.nodes.column("gain").to_numpy()
        inner = feature != LEAF
        by_feature = np.bincount(feature[inner], gain[inner], len(self.names))
        return (by_feature / max(by_feature.sum(), 1e-300)).tolist()

    def node_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.nodes.to_pandas(), NODES)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes).coalesce(1).write.parquet(f"{path}/nodes")
        about = json.dumps({"names": self.names, "fill": self.fill})
        spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> TreeModel:
        about = json.loads(spark.read.text(f"{path}/features").first().value)
        nodes = spark.read.schema(NODES).parquet(f"{path}/nodes").orderBy("tree", "node").toArrow()
        if not len(nodes):
            raise ValueError(f"{path} has no nodes")
        return TreeModel(about["names"], about["fill"], nodes)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class BinnedRows:
    """Rows ready for fits: ``part``, ``label`` and a byte for each feature, by the ``edges`` of its bins.

    ``rows`` holds them in blocks of many rows, as every fit reads all of them again.

    A value's bin is the number of edges that aren't above it; the last bin is that of missing values.
    """

    names: list[str]
    fill: list[float] | None
    edges: list[np.ndarray]
    bins: int
    tasks: int
    search_tasks: int
    rows: DataFrame


def _matrix(batch: pa.RecordBatch, fill: np.ndarray | None) -> np.ndarray:
    """The features of a batch by row; missing ones take ``fill``, or without it NaN."""
    x = batch.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(batch), -1)
    return x if fill is None else np.where(np.isnan(x), fill, x)


def _shares(bins: int) -> np.ndarray:
    """The quantiles between bins; the outer ones halve the way to the extremes step by step, as amounts differ most there."""
    tail = (bins - 3) // 8
    step = 1 / (bins - 2 - 2 * tail)
    return np.array(sorted([i * step for i in range(1, bins - 2 - 2 * tail)]
                           + [x for i in range(1, tail + 1) for x in (step / 2 ** i, 1 - step / 2 ** i)]))


def _edges(rows: DataFrame, width: int, bins: int, fill: np.ndarray | None) -> list[np.ndarray]:
    """Bin edges of each feature from its quantiles; the last one lies just above the largest value.

    Tasks sort their values and pass on ``QUANTILE_POINTS`` of them for every
    ``QUANTILE_ROWS`` rows, so a quantile's rank is wrong by one in
    ``QUANTILE_POINTS`` at most. With fewer rows it is exact.
    """
    shares = _shares(bins)

    def points(x: np.ndarray) -> pa.RecordBatch:
        values, counts = [], []
        for column in np.ascontiguousarray(x.T):
            v = np.sort(column[~np.isnan(column)])
            at = np.arange(len(v))
            if len(v) > QUANTILE_POINTS:
                at = np.append(0, np.arange(1, QUANTILE_POINTS + 1) * len(v) // QUANTILE_POINTS - 1)
            values.append(v[at])
            counts.append(np.diff(at, prepend=-1))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(values, pa.list_(pa.float32())),
                                           pa.array(counts, pa.list_(pa.int64()))], names=["feature", "points", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            held.append(_matrix(batch, fill))
            count += len(batch)
            if count >= QUANTILE_ROWS:
                yield points(np.concatenate(held))
                held, count = [], 0
        if count:
            yield points(np.concatenate(held))

    def merge(found: pa.Table) -> pa.Table:
        value, count = (found.column(n).combine_chunks().flatten().to_numpy() for n in ("points", "counts"))
        edges = np.zeros(0, np.float32)
        if len(value):
            order = np.argsort(value, kind="stable")
            value, upto = value[order], np.cumsum(count[order])
            inner = np.unique(value[np.searchsorted(upto, np.ceil(shares * upto[-1]))])
            edges = np.append(inner[inner > value[0]], np.nextafter(value[-1], np.float32(np.inf)))
        return pa.table({"feature": found.column("feature")[:1], "edges": pa.array([edges], pa.list_(pa.float32()))})

    found = (rows.select("features").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(summarise, "feature int, points array<float>, counts array<bigint>")
             .groupBy("feature").applyInArrow(merge, "feature int, edges array<float>").collect())
    by_feature = {r.feature: np.array(r.edges, np.float32) for r in found}
    return [by_feature.get(i, np.zeros(0, np.float32)) for i in range(width)]


def bin_rows(rows: DataFrame, names: Sequence[str], fill: Sequence[float] | None, bins: int = 64,
             trains: Column | None = None) -> BinnedRows:
    """Bin rows with row_id, part, label and features (an array of floats), for any number of fits.

    Bins follow the quantiles of the rows that ``trains`` names (default: all).
    Rows are laid out by row_id, so that equal rows give equal models.
    """
    spark = rows.sparkSession
    work_dir(spark)
    ship_package(spark)
    filler = None if fill is None else np.array(fill, np.float32)
    edges = _edges(rows.where(trains) if trains is not None else rows, len(names), bins, filler)
    most, count = min(MOST_TASKS, spark.sparkContext.defaultParallelism), rows.count()
    tasks, search_tasks = (max(1, min(most, math.ceil(count / n))) for n in (ROWS_PER_TASK, SEARCH_ROWS_PER_TASK))

    def to_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, filler)
            codes = np.empty(x.shape, np.uint8)
            for i, e in enumerate(edges):
                codes[:, i] = np.where(np.isnan(x[:, i]), bins - 1, np.searchsorted(e, x[:, i], "right"))
            block = batch.column("part").to_numpy(), batch.column("label").to_numpy(), codes
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes()]) for b in block], names=["part", "label", "codes"])

    laid_out = rows.select("row_id", F.col("part").cast("int").alias("part"), F.col("label").cast("double").alias("label"),
                           "features").repartition(tasks, "row_id").sortWithinPartitions("row_id")
    coded = laid_out.mapInArrow(to_bins, "part binary, label binary, codes binary").checkpoint(eager=True)
    return BinnedRows(list(names), None if fill is None else [float(m) for m in fill], edges, bins, tasks, search_tasks,
                      coded)


def _fit(data: BinnedRows, how: Growth, train_parts: Sequence[int], test_parts: Sequence[int] = (),
         in_search: bool = False) -> tuple[pa.Table, list[float]]:
    """Nodes of an ensemble grown on some parts of the rows, and the mean absolute error of others after each tree.

    A fit ``in_search`` gives only the errors.
    """
    tasks = data.search_tasks if in_search else data.tasks
    edges, width, several = data.edges, len(data.names), tasks > 1
    parts = [*train_parts, *test_parts]
    spark = data.rows.sparkSession
    place, files = hadoop_path(spark, new_run_dir(spark, "exchanges"))
    folder = place.toString().replace("file:/", "/", 1) if several else None

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, label, codes = [np.zeros(0, np.int32)], [np.zeros(0)], [np.zeros((0, width), np.uint8)]
        for batch in batches:
            for of_part, of_label, of_codes in zip(*(batch.column(n) for n in ("part", "label", "codes"))):
                here = np.frombuffer(of_part.as_buffer(), np.int32)
                keep = np.isin(here, parts)
                part.append(here[keep])
                label.append(np.frombuffer(of_label.as_buffer())[keep])
                codes.append(np.frombuffer(of_codes.as_buffer(), np.uint8).reshape(-1, width)[keep])
        exchange = Exchange(BarrierTaskContext.get(), folder) if several else None
        share, add_up = (exchange.share, exchange.add_up) if several else (0, lambda mine: mine)
        grower = Grower(np.concatenate(codes), np.concatenate(label), np.isin(np.concatenate(part), train_parts),
                        np.array([len(e) for e in edges]), how, add_up, share)
        mean, rows, trees, errors = grower.ensemble()
        if share:
            return
        if not in_search:
            if not how.forest:
                yield _batch(-1, [0], [rows], [LEAF], [np.nan], [False], [0], [0], [mean], [0.0])
            for number, t in enumerate(trees):
                threshold = [edges[f][b] if f != LEAF else np.nan for f, b in zip(t.feature, t.bin)]
                yield _batch(number, np.arange(len(t.feature)), t.rows, t.feature, threshold, t.missing_left, t.left,
                             t.right, t.value, t.gain)
        # The errors follow the nodes, as nodes of trees that don't exist.
        yield _batch(how.num_trees, np.arange(len(errors)), *[np.zeros(len(errors))] * 6, errors, np.zeros(len(errors)))

    ship_package(spark)
    rows = data.rows if tasks == data.tasks else data.rows.coalesce(tasks)
    found = rows.mapInArrow(grow, NODES, barrier=several).toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    if several:
        files.delete(place, True)
    is_error = found.column("tree").to_numpy() == how.num_trees
    return found.filter(~is_error), found.column("leaf_value").to_numpy()[is_error].tolist()


def _batch(tree: int, node, rows, feature, threshold, missing_left, left, right, value, gain) -> pa.RecordBatch:
    columns = [(np.full(len(node), tree), pa.int32()), (node, pa.int32()), (rows, pa.int64()), (feature, pa.int32()),
               (threshold, pa.float64()), (missing_left, pa.bool_()), (left, pa.int32()), (right, pa.int32()),
               (value, pa.float64()), (gain, pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(v).astype(t.to_pandas_dtype())) for v, t in columns],
                                      names=[part.split()[0] for part in NODES.split(", ")])


def growth(params: TreeParams, bins: int, forest: bool = False) -> Growth:
    return Growth(params.num_trees, params.max_depth, params.learning_rate, params.seed, bins, forest)


def fit(data: BinnedRows, params: TreeParams, train_parts: Sequence[int], test_parts: Sequence[int] = (),
        forest: bool = False) -> tuple[TreeModel, list[float]]:
    """An ensemble fitted on ``train_parts``, and the mean absolute error of ``test_parts`` after each of its trees."""
    nodes, errors = _fit(data, growth(params, data.bins, forest), train_parts, test_parts)
    return TreeModel(data.names, data.fill, nodes), errors


@dataclass(frozen=True)
class Candidate:
    num_trees: int
    max_depth: int
    learning_rate: float


ERRORS = "errors array<double>"


def _noted(spark: SparkSession, path: str) -> list[float] | None:
    try:
        row = spark.read.schema(ERRORS).parquet(path).first()
    except AnalysisException:
        return None
    return list(row.errors) if row else None


def cross_validate(data: BinnedRows, candidates: Sequence[Candidate], folds: int, seed: int = 42,
                   forest: bool = False, log: str | None = None) -> list[float]:
    """Mean absolute error of every candidate over the folds, which are parts 0 to ``folds`` - 1 of the rows.

    ``log`` is a folder for the errors of finished fits, kept by what the binned
    rows hold and how they are laid out. A search that was interrupted goes on from there.

    Candidates that share depth and learning rate share one fit a fold, with the
    most trees; the errors after each tree give the shorter models.
    """
    most: dict[tuple[int, float], int] = {}
    for c in candidates:
        key = (c.max_depth, c.learning_rate)
        most[key] = max(most.get(key, 0), c.num_trees)
    # Costliest fits first, so that the last ones to run are short.
    tasks = sorted(((key, f) for key in most for f in range(folds)), key=lambda t: -most[t[0]] * (t[0][0] + 2))
    spark = data.rows.sparkSession
    content = data.rows.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0] if log else None

    def run(task: tuple[tuple[int, float], int]) -> list[float]:
        (depth, rate), fold = task
        how = Growth(most[(depth, rate)], depth, rate, seed, data.bins, forest)
        name = hashlib.sha256(f"{content} {how} {folds} {fold}".encode()).hexdigest()
        if log and (known := _noted(spark, f"{log}/{name}")):
            return known
        errors = _fit(data, how, [f for f in range(folds) if f != fold], [fold], in_search=True)[1]
        if log:
            spark.createDataFrame([(errors,)], ERRORS).coalesce(1).write.mode("append").parquet(f"{log}/{name}")
        return errors

    at_once = max(1, spark.sparkContext.defaultParallelism // data.search_tasks)
    with ThreadPoolExecutor(min(at_once, len(tasks))) as pool:
        errors = dict(zip(tasks, pool.map(run, tasks)))
    return [sum(errors[((c.max_depth, c.learning_rate), f)][c.num_trees - 1] for f in range(folds)) / folds
            for c in candidates]


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)
