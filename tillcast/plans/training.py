"""Training jobs: split, tune, fit, evaluate, compare, save.

The labelled feature rows are built once per session and data folder and kept
in memory and on disk; the fitted models and tuning scores are reused by the
jobs that need them. Only models, scores and small aggregates reach the driver.

Tuning: 5-fold cross-validated mean absolute
error over the training rows, 27 candidates (trees 50/100/200, depth 3/5/7,
learning rate 0.01/0.1/0.3), the lowest mean error wins and is refitted on all
training rows. Folds and candidates run concurrently; candidates differing
only in tree count share one fit per fold.

These jobs fill missing features with their training means;
``missing_aware_trees`` learns a side for them instead.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.modeling import trees
from tillcast.modeling.trees import BinnedRows, Candidate, TreeModel
from tillcast.operators import evaluation, features as feat, model_input as mi, profiling, splits
from tillcast.session import folder_name, new_run_dir, work_dir
from tillcast.sources.model_store import ModelStore
from tillcast.sources.tables import order_lines, table_version
from tillcast.spec import GridSpec, SalesSpec, TreeParams

_MEMO: dict = {}
TEST = -1


def _memo(spark: SparkSession, data_dir: str, what: tuple, build):
    key = (spark.sparkContext.applicationId, folder_name(data_dir), table_version(spark, data_dir, "order_lines"), what)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def model_root(spark: SparkSession, data_dir: str) -> str:
    """Where model versions of a data folder live: under the shared work folder."""
    return os.path.join(work_dir(spark), "models", folder_name(data_dir))


def _search_log(spark: SparkSession, data_dir: str) -> str:
    """Where the finished fits of searches are noted."""
    return os.path.join(work_dir(spark), "searches", folder_name(data_dir))


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    return ModelStore(spark, model_root(spark, data_dir))


@dataclass
class TrainingSet:
    """Labelled rows with their features as a list, split into training and test rows."""

    manifest: list[str]
    means: list[float]
    rows: DataFrame
    n_train: int
    n_test: int
    train_mean: float
    folds: int = 5
    fits: dict = field(default_factory=dict)

    @property
    def frame(self) -> DataFrame:
        """The rows with a column for each feature."""
        return mi.feature_columns(self.rows, self.manifest)

    @property
    def train(self) -> DataFrame:
        return self.frame.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.frame.filter(F.col("is_test"))

    def binned(self, label: Column | None = None) -> BinnedRows:
        """The rows as input of fits: training rows in the part of their fold, test rows in part ``TEST``.

        Rows without a value of ``label`` (default: the label column) are left out.
        """
        if label is None and "binned" in self.fits:
            return self.fits["binned"]
        rows = self.rows.withColumn("part", F.when(F.col("is_test"), TEST).otherwise(F.col("fold")))
        if label is not None:
            rows = rows.withColumn("label", label).where(F.col("label").isNotNull())
        data = trees.bin_rows(rows, self.manifest, self.means, trains=F.col("part") != TEST)
        if label is None:
            self.fits["binned"] = data
        return data


def model_rows(frame: DataFrame, manifest: list[str]) -> DataFrame:
    features = F.array(*[F.col(f"`{n}`").cast("float") for n in manifest])
    return frame.select("*", features.alias("features"))


def build_training_set(lines: DataFrame, spec: SalesSpec = SalesSpec(), leak_free: bool = False,
                       test_fraction: float = 0.2, folds: int = 5, seed: int = 42) -> TrainingSet:
    """Labelled feature rows with ``is_test`` and ``fold``, laid out for repeatable fits.

    The standard set uses the feature table and a seeded random split; the
    leak-free set uses history that ends at the previous line, customer
    statistics from training rows only, and the latest fifth by time as test.
    """
    manifest = mi.feature_manifest(lines.schema, spec)
    if leak_free:
        dated = feat.with_order_ts(lines, spec)
        split = splits.chronological_split(
            dated.select("row_id", "order_ts", "SALES"), test_fraction).select("row_id", "is_test")
        table = feat.leak_free_features(lines, spec, split.filter(~F.col("is_test")).select("row_id"),
                                        columns=manifest)
        labelled = mi.model_input_table(table, manifest, spec, carry=("order_ts",)).join(split, "row_id")
    else:
        table = feat.feature_table(lines, spec, columns=manifest)
        labelled = mi.model_input_table(table, manifest, spec, carry=("order_ts",))
        labelled = labelled.withColumn(
            "is_test", splits.hash_unit(F.col("row_id"), seed, "holdout") < F.lit(float(test_fraction)))
    rows = trees.persist(splits.cv_folds(labelled, folds, seed))
    counts = rows.groupBy("is_test").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("m")).collect()
    by_flag = {r.is_test: r for r in counts}
    n_train = by_flag[False].n if False in by_flag else 0
    n_test = by_flag[True].n if True in by_flag else 0
    means = mi.feature_means(rows.filter(~F.col("is_test")), len(manifest))
    train_mean = float(by_flag[False].m) if False in by_flag else 0.0
    return TrainingSet(manifest, means, rows, n_train, n_test, train_mean, folds)


def training_set(spark: SparkSession, data_dir: str, spec: SalesSpec = SalesSpec(),
                 leak_free: bool = False, folds: int = 5) -> TrainingSet:
    return _memo(spark, data_dir, ("set", spec, leak_free, folds),
                 lambda: build_training_set(order_lines(spark, data_dir), spec, leak_free, folds=folds))


def _fitted(ts: TrainingSet, params: TreeParams, forest: bool = False) -> tuple[TreeModel, list[float]]:
    """Trees fitted on all training rows, and their test error after each (reused within the session)."""
    key = ("forest" if forest else "boosted", params)
    if key not in ts.fits:
        ts.fits[key] = trees.fit(ts.binned(), params, range(ts.folds), [TEST], forest)
    return ts.fits[key]


def fitted_boosted(ts: TrainingSet, params: TreeParams) -> TreeModel:
    """Boosted trees fitted on all training rows."""
    return _fitted(ts, params)[0]


def test_predictions(ts: TrainingSet, model: TreeModel) -> DataFrame:
    """row_id, order_ts, actual, predicted for the test rows."""
    return (model.transform(ts.test)
            .select("row_id", "order_ts", F.col("label").alias("actual"), F.col("prediction").alias("predicted")))


def _metrics(predictions: DataFrame, train_mean: float) -> dict[str, float]:
    e = F.col("actual") - F.col("predicted")
    row = predictions.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
                          F.avg(F.abs(F.col("actual") - F.lit(train_mean))).alias("baseline")).first()
    return {"mae": row.mae, "rmse": row.rmse, "baseline_mae": row.baseline}


# ---------------------------------------------------------------- single model

def fit_boosted_model(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Train squared-error boosted trees on the training rows; report holdout errors."""
    ts = training_set(spark, data_dir)
    m = _metrics(test_predictions(ts, fitted_boosted(ts, params)), ts.train_mean)
    return spark.createDataFrame(
        [(ts.n_train, ts.n_test, m["mae"], m["rmse"], m["baseline_mae"])],
        "n_train bigint, n_test bigint, mae double, rmse double, baseline_mae double")


def holdout_predictions(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """One prediction per held-out line next to its actual sales."""
    ts = training_set(spark, data_dir)
    return test_predictions(ts, fitted_boosted(ts, params)).select("row_id", "actual", "predicted")


def importance_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(zip(model.names, model.importances()))]
    return spark.createDataFrame(rows, "position int, feature_name string, importance double")


def feature_importance(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Importance of each manifest feature in the fitted model (sums to 1)."""
    ts = training_set(spark, data_dir)
    return importance_table(spark, fitted_boosted(ts, params))


def rank_importances(importances: DataFrame, k: int = 15) -> DataFrame:
    order = [F.col("importance").desc(), F.col("position").asc()]
    return (importances.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature_name", "importance"))


def top_features(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """The fifteen most important features, rank 1 first."""
    return rank_importances(feature_importance(spark, data_dir, params))


def model_roundtrip(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Save the model with its manifest as a new version, load both, compare predictions."""
    ts = training_set(spark, data_dir)
    model = fitted_boosted(ts, params)
    store = model_store(spark, data_dir)
    version = store.save(model, ts.manifest, promote=False)
    loaded = store.load(version)
    before = model.transform(ts.test).select("row_id", F.col("prediction").alias("before"))
    after = loaded.model.transform(align_columns(ts.test, loaded.manifest)).select(
        "row_id", F.col("prediction").alias("after"))
    return (before.join(after, "row_id")
            .select("row_id", "before", "after", (F.col("before") == F.col("after")).alias("same")))


def align_columns(df: DataFrame, manifest: list[str], keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Columns in manifest order; a manifest column the table lacks becomes 0."""
    have = set(df.columns)
    cols = [F.col(f"`{n}`").cast("float").alias(n) if n in have else F.lit(0.0).cast("float").alias(n)
            for n in manifest]
    return df.select(*[k for k in keep if k in have], *cols)


def staged_holdout_error(spark: SparkSession, data_dir: str, max_depth: int = 5, learning_rate: float = 0.1,
                         num_trees: int = 200) -> DataFrame:
    """Holdout MAE of the first k trees of one long model, k = 1 .. num_trees."""
    ts = training_set(spark, data_dir)
    staged = _fitted(ts, TreeParams(num_trees, max_depth, learning_rate))[1]
    return spark.createDataFrame([(k + 1, float(v)) for k, v in enumerate(staged)], "k int, test_mae double")


def log_target_model(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Holdout MAE of the plain model and of one trained on log(1 + sales).

    Training lines with negative sales (credits) are left out of the log
    model's training, not of the test.
    """
    ts = training_set(spark, data_dir)
    plain = _metrics(test_predictions(ts, fitted_boosted(ts, params)), ts.train_mean)["mae"]
    logs = ts.binned(F.when(F.col("label") >= 0, F.log1p("label")))
    log_model = trees.fit(logs, params, range(ts.folds))[0]
    pred = log_model.transform(ts.test).select(
        F.col("label").alias("actual"), F.expm1("prediction").alias("predicted"))
    log_mae = pred.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    return spark.createDataFrame([(plain, float(log_mae))], "mae_plain double, mae_log double")


# ---------------------------------------------------------------- tuning

def grid_candidates(grid: GridSpec = GridSpec()) -> list[Candidate]:
    return [Candidate(t, d, r) for t in grid.num_trees for d in grid.max_depth for r in grid.learning_rate]


def parameter_grid(spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()) -> DataFrame:
    """The 27 boosted-tree candidates of the tuning grid."""
    rows = [(c.num_trees, c.max_depth, c.learning_rate) for c in grid_candidates(grid)]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, learning_rate double")


def _grid_scores(spark: SparkSession, data_dir: str, leak_free: bool = False, grid: GridSpec = GridSpec()
                 ) -> list[tuple[Candidate, float]]:
    def build():
        ts = training_set(spark, data_dir, leak_free=leak_free, folds=grid.folds)
        cands = grid_candidates(grid)
        scores = trees.cross_validate(ts.binned(), cands, grid.folds, grid.seed, log=_search_log(spark, data_dir))
        return list(zip(cands, scores))
    return _memo(spark, data_dir, ("grid", leak_free, grid), build)


def _best(scored: list[tuple[Candidate, float]]) -> Candidate:
    return min(scored, key=lambda cs: (cs[1], cs[0].num_trees, cs[0].max_depth, cs[0].learning_rate))[0]


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold cross-validated MAE of every grid candidate, and the winner."""
    scored = _grid_scores(spark, data_dir)
    best = _best(scored)
    rows = [(c.num_trees, c.max_depth, c.learning_rate, float(s), c == best) for c, s in scored]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, learning_rate double, "
                                       "mean_cv_mae double, is_best boolean")


def sampled_candidates(n_candidates: int = 20, seed: int = 42) -> list[Candidate]:
    """Random settings: trees 50-200, depth 3-7 (whole numbers), rate 0.01-0.3."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_candidates):
        out.append(Candidate(int(rng.integers(50, 201)), int(rng.integers(3, 8)), float(rng.uniform(0.01, 0.3))))
    return out


def sampled_parameter_search(spark: SparkSession, data_dir: str, n_candidates: int = 20, seed: int = 42) -> DataFrame:
    """Random search: each sampled setting scored by 5-fold cross-validated MAE."""
    ts = training_set(spark, data_dir)
    cands = sampled_candidates(n_candidates, seed)
    scores = trees.cross_validate(ts.binned(), cands, ts.folds, seed, log=_search_log(spark, data_dir))
    best = min(range(len(cands)), key=lambda i: (scores[i], i))
    rows = [(i + 1, c.num_trees, c.max_depth, c.learning_rate, float(scores[i]), i == best)
            for i, c in enumerate(cands)]
    return spark.createDataFrame(rows, "candidate int, num_trees int, max_depth int, learning_rate double, "
                                       "mean_cv_mae double, is_best boolean")


def random_forest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best boosted trees versus best random forest on the same folds and holdout."""
    ts = training_set(spark, data_dir)
    scored = _grid_scores(spark, data_dir)
    best = _best(scored)
    gbt_cv = next(s for c, s in scored if c == best)
    gbt_model = fitted_boosted(ts, TreeParams(best.num_trees, best.max_depth, best.learning_rate))
    gbt_test = _metrics(test_predictions(ts, gbt_model), ts.train_mean)["mae"]
    settings = [Candidate(t, d, 1.0) for t in (50, 100, 200) for d in (3, 5, 7)]
    forest_cv = trees.cross_validate(ts.binned(), settings, ts.folds, forest=True, log=_search_log(spark, data_dir))
    cv, trees_, depth = min((s, c.num_trees, c.max_depth) for c, s in zip(settings, forest_cv))
    forest = _fitted(ts, TreeParams(trees_, depth, 1.0), forest=True)[0]
    forest_test = _metrics(test_predictions(ts, forest), ts.train_mean)["mae"]
    return spark.createDataFrame([("boosted_trees", float(gbt_cv), float(gbt_test)),
                                  ("random_forest", float(cv), float(forest_test))],
                                 "model_family string, mean_cv_mae double, test_mae double")


# ---------------------------------------------------------------- reports and saving

@dataclass
class TrainingReport:
    metrics: DataFrame
    worst_predictions: DataFrame
    top_features: DataFrame
    weekly_error: DataFrame
    monthly_sales: DataFrame
    order_date_range: DataFrame
    model: TreeModel
    manifest: list[str]
    values: dict


def build_training_report(spark: SparkSession, data_dir: str, leak_free: bool = False,
                          grid: GridSpec = GridSpec()) -> TrainingReport:
    """Tune, fit the winner on the training rows, and build every report table."""
    ts = training_set(spark, data_dir, leak_free=leak_free, folds=grid.folds)
    best = _best(_grid_scores(spark, data_dir, leak_free, grid))
    model = fitted_boosted(ts, TreeParams(best.num_trees, best.max_depth, best.learning_rate))
    preds = test_predictions(ts, model)
    m = _metrics(preds, ts.train_mean)
    values = {"n_train": ts.n_train, "n_test": ts.n_test, **m, "best_num_trees": best.num_trees,
              "best_max_depth": best.max_depth, "best_learning_rate": best.learning_rate}
    errors = evaluation.prediction_errors(preds)
    lines = feat.with_order_ts(order_lines(spark, data_dir))
    metrics = spark.createDataFrame([(k, float(v)) for k, v in values.items()], "metric string, value double")
    return TrainingReport(
        metrics=metrics,
        worst_predictions=evaluation.worst_predictions(errors),
        top_features=rank_importances(importance_table(spark, model)),
        weekly_error=evaluation.weekly_error(errors),
        monthly_sales=evaluation.monthly_totals(lines),
        order_date_range=profiling.order_date_range(lines),
        model=model, manifest=ts.manifest, values=values)


def write_report(report: TrainingReport, folder: str) -> None:
    for name in ("metrics", "worst_predictions", "top_features", "weekly_error", "monthly_sales",
                 "order_date_range"):
        getattr(report, name).write.mode("overwrite").parquet(os.path.join(folder, name))


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the tuned model; the diagnostic tables are written beside them."""
    report = _memo(spark, data_dir, ("report", False), lambda: build_training_report(spark, data_dir))
    write_report(report, new_run_dir(spark, "reports"))
    return report.metrics


def leak_free_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest forecasting errors: leak-free features, split by date, same tuning."""
    report = _memo(spark, data_dir, ("report", True), lambda: build_training_report(spark, data_dir, True))
    keep = ("n_train", "n_test", "mae", "rmse", "baseline_mae")
    return report.metrics.filter(F.col("metric").isin(*keep))


def retrain(spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()) -> DataFrame:
    """Scheduled retraining: reload every line, rebuild features, tune, fit, save.

    The new version is written in full and marked complete before it is
    promoted; metrics are reported but do not gate the save.
    """
    n_read = order_lines(spark, data_dir).count()
    report = build_training_report(spark, data_dir, grid=grid)
    store = model_store(spark, data_dir)
    version = store.save(report.model, report.manifest, promote=True)
    v = report.values
    return spark.createDataFrame(
        [(version, n_read, v["n_train"] + v["n_test"], v["mae"], v["rmse"], store.is_complete(version))],
        "version bigint, n_rows_read bigint, n_rows_trained bigint, mae double, rmse double, complete boolean")


def refit_full(spark: SparkSession, data_dir: str, grid: GridSpec = GridSpec()) -> DataFrame:
    """Refit the winning setting on every labelled line and save it as a new version.

    The version isn't promoted: it saw the test rows, so nothing could judge it.
    """
    ts = training_set(spark, data_dir, folds=grid.folds)
    best = _best(_grid_scores(spark, data_dir, grid=grid))
    data = trees.bin_rows(ts.rows.withColumn("part", F.lit(0)), ts.manifest, mi.feature_means(ts.rows, len(ts.manifest)))
    model = trees.fit(data, TreeParams(best.num_trees, best.max_depth, best.learning_rate), [0])[0]
    train_mae = model.transform(ts.frame).agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    model_store(spark, data_dir).save(model, ts.manifest, promote=False)
    return spark.createDataFrame(
        [(ts.n_train + ts.n_test, best.num_trees, best.max_depth, best.learning_rate, float(train_mae))],
        "n_rows bigint, num_trees int, max_depth int, learning_rate double, train_mae double")


def model_quality_gate(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """Promote a newly trained model only if its holdout MAE is no worse than that of the one in use."""
    ts = training_set(spark, data_dir)
    store = model_store(spark, data_dir)
    current_mae = None
    if store.current_version() is not None:
        loaded = store.load()
        scored = loaded.model.transform(align_columns(ts.test.select("row_id", "label", *ts.manifest),
                                                      loaded.manifest, ("row_id", "label")))
        current_mae = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    new_model = fitted_boosted(ts, params)
    new_mae = _metrics(test_predictions(ts, new_model), ts.train_mean)["mae"]
    version = store.save(new_model, ts.manifest, promote=False)
    promoted = current_mae is None or new_mae <= current_mae
    if promoted:
        store.promote(version)
    return spark.createDataFrame([(current_mae, float(new_mae), promoted)],
                                 "current_mae double, new_mae double, promoted boolean")


# ---------------------------------------------------------------- trees that handle missing values themselves

def missing_aware_model(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> TreeModel:
    """Boosted trees over all labelled lines; each split learns which side missing features go to."""
    def build():
        ts = training_set(spark, data_dir)
        return trees.fit(trees.bin_rows(ts.rows.withColumn("part", F.lit(0)), ts.manifest, None), params, [0])[0]
    return _memo(spark, data_dir, ("missing aware", params), build)


def missing_aware_trees(spark: SparkSession, data_dir: str, params: TreeParams = TreeParams()) -> DataFrame:
    """The nodes of boosted trees that learn where missing features go and shrink their leaf values.

    A prediction is the mean label plus one leaf_value of each tree. An inner node
    sends values below its threshold to the left, and missing ones if missing_left.
    """
    nodes = missing_aware_model(spark, data_dir, params)
    names = F.array(*[F.lit(n) for n in nodes.names])
    inner = F.col("feature") >= 0
    def of_inner(column: str) -> Column:
        return F.when(inner, F.col(column)).alias(column)
    return nodes.node_table(spark).where("tree >= 0").select(
        "tree", "node", "n_rows", F.when(inner, F.get(names, F.col("feature"))).alias("feature_name"),
        of_inner("threshold"), of_inner("missing_left"), of_inner("left_node"), of_inner("right_node"),
        F.when(~inner, F.col("leaf_value")).alias("leaf_value"))
