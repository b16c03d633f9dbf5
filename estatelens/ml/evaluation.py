"""Training, cross-validation, grid search and comparison of price models.

Rows are listing rows of a profile (trimmed model rows, or v2 rows).  The
feature pipeline is fitted on each training part only, so encoders and
medians never see the rows they are scored on.  Folds are blocks of a seeded
exact shuffle, so their sizes are exact and do not depend on partitioning.
Per-fold feature frames are cached once and reused by every parameter
combination of a grid.  A fit on few rows is many short jobs that leave most
cores idle, so such fits run side by side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.ml import estimators as est
from estatelens.ml.boosting import BoostingParams, fit_boosted
from estatelens.ml.deep_forest import fit_deep_forest
from estatelens.ml.features import PROFILE_FEATURES, FeatureModel
from estatelens.ml.metrics import regression_metrics
from estatelens.operators.ranking import assign_folds, split_train_test
from estatelens.session import ship_library, stage

# Parameter grids searched per model family.
GRIDS = {
    "ridge": [{"alpha": a} for a in (0.01, 0.1, 1, 10, 100, 500, 1000)],
    "tree": [{"max_depth": d} for d in (2, 3, 4, 5, 6, 8)],
    "forest": [{"n_trees": t, "max_depth": d} for t in (10, 20) for d in (3, 5, 7)],
    "mlp": [{"hidden": h, "epochs": e} for h in (16, 24) for e in (20, 30)],
}


def make_estimator(family: str, params: dict, n_features: int, seed: int = 42, bins: int = est.MAX_BINS):
    if family in ("ols", "ridge"):
        return est.RidgeEstimator(params.get("alpha", 0.0 if family == "ols" else 1.0))
    if family == "tree":
        return est.tree(params.get("max_depth", 5), seed, bins=bins)
    if family == "forest":
        return est.forest(params.get("n_trees", 20), params.get("max_depth", 5), n_features, seed, bins=bins)
    if family == "mlp":
        from estatelens.ml.mlp import MLPRegressor
        return MLPRegressor(hidden=params.get("hidden", 24), epochs=params.get("epochs", 30),
                            lr=params.get("lr", 0.05), batch=params.get("batch", 32), seed=seed)
    raise ValueError(f"unknown model family {family}")


def with_label(df: DataFrame, raw_target: bool = False) -> DataFrame:
    return df.withColumn("label", F.col("price").cast("double") if raw_target else F.log("price"))


def add_validation_slice(train: DataFrame, frac: float = 0.1, seed: int = 7) -> DataFrame:
    """Mark a seeded slice of training rows as the early-stopping hold-out (``is_valid``)."""
    marked = split_train_test(train, 1.0 - frac, seed)
    return marked.withColumn("is_valid", ~F.col("is_train")).drop("is_train")


def small(df: DataFrame) -> DataFrame:
    """A small result (a few rows of metrics) as a local table, so no cache has to outlive the job."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def release(frames) -> None:
    """Drop the cached fold frames once every fit that needs them is done."""
    for _, tr, va in frames:
        tr.unpersist()
        va.unpersist()


#: Most fits that run side by side, and the training rows that they may hold together: a fit on more rows keeps the cluster busy alone.
FITS_AT_ONCE = 8
ROWS_AT_ONCE = 4_000_000


def side_by_side(spark: SparkSession, calls: list[Callable], n_rows: int) -> list:
    """What the ``calls``, each on ``n_rows`` rows, return, in their order."""
    ship_library(spark)
    width = max(1, min(FITS_AT_ONCE, ROWS_AT_ONCE // max(1, n_rows)))
    with ThreadPool(width) as pool:
        return pool.map(lambda call: call(), [inheritable_thread_target(spark)(call) for call in calls], chunksize=1)


#: How the boosted families differ from the boosted trees' own settings.
BOOSTED = {"boosted": {}, "boosted_early_stop": {"max_depth": 8, "max_leaves": 63, "min_rows": 10, "patience": 50}}

#: Depth from which a forest has too many nodes to add up each level's statistics over the cluster.
DEEP = 12


def learning_curve(train_feat: DataFrame, params: dict, seed: int = 42) -> DataFrame:
    """Error in log price after each boosting round, on the fitted and on the held-out rows (``is_valid``).

    Round 0 predicts the mean of the fitted rows.  The last round is the one after which
    training stops; ``is_best`` marks the round that is kept.
    """
    model, errors = fit_boosted(train_feat, BoostingParams(**BOOSTED["boosted_early_stop"] | params), seed)
    return train_feat.sparkSession.createDataFrame(
        [(i, math.sqrt(a), math.sqrt(b), i == len(model.trees)) for i, (a, b) in enumerate(errors)],
        "round int, fit_rmse double, holdout_rmse double, is_best boolean")


def fit_family(family: str, params: dict, train_feat: DataFrame, n_features: int, seed: int = 42, bins: int | None = None):
    """Fit one model; ``bins``, if known, are those of :func:`estimators.bins_for`."""
    if family in BOOSTED:
        settings = BoostingParams(**BOOSTED[family] | params)
        return fit_boosted(add_validation_slice(train_feat) if settings.patience else train_feat, settings, seed)[0]
    if family == "forest" and params.get("max_depth", 5) >= DEEP:
        return fit_deep_forest(train_feat, params.get("n_trees", 20), params["max_depth"], seed)
    if bins is None:
        bins = est.bins_for(train_feat) if family in ("tree", "forest") else est.MAX_BINS
    return make_estimator(family, params, n_features, seed, bins).fit(train_feat)


def r2_of(pred: DataFrame, label: str = "label") -> float:
    row = pred.agg(F.sum((F.col(label) - F.col("prediction")) ** 2).alias("sse"),
                   F.var_pop(label).alias("v"), F.count(F.lit(1)).alias("n")).first()
    if not row["n"] or not row["v"]:
        return 0.0
    return 1.0 - row["sse"] / (row["v"] * row["n"])


def fold_frames(rows: DataFrame, profile: str, k: int = 5, seed: int = 42, raw_target: bool = False):
    """Cached (fold, train features, validation features) for every fold; too few rows are an error."""
    folded = assign_folds(rows, k, seed)
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    for f in range(k):
        n_valid = sizes.get(f, 0)
        if total - n_valid < 10 or n_valid < 2:
            raise ValueError(f"fold {f} of {k} has {n_valid} of {total} rows: too few to train on the rest and score it")

    def encoded(f: int) -> tuple[int, DataFrame, DataFrame]:
        tr, va = folded.filter(F.col("fold") != f), folded.filter(F.col("fold") == f)
        fm = FeatureModel.fit(tr, profile)
        train, valid = (with_label(fm.transform(part), raw_target).cache() for part in (tr, va))
        train.count()  # fills the cache before several fits ask for it at once
        return f, train, valid

    return side_by_side(rows.sparkSession, [partial(encoded, f) for f in range(k)], total)


@dataclass
class SplitFeatures:
    """Features of the training and test rows, from encoders fitted on the training ``rows``."""

    fitted: FeatureModel
    rows: DataFrame
    train: DataFrame
    test: DataFrame


def split_features(rows: DataFrame, profile: str, frac: float = 0.8, seed: int = 42,
                   raw_target: bool = False) -> SplitFeatures:
    """Split, encode and store the rows once, for any number of models."""
    split = split_train_test(rows, frac, seed)
    train, test = (split.filter(part).drop("is_train") for part in ("is_train", "not is_train"))
    fm = FeatureModel.fit(train, profile)
    return SplitFeatures(fm, train, *[stage(with_label(fm.transform(part), raw_target), name)
                                      for part, name in ((train, "train"), (test, "test"))])


def _fold_scores(spark: SparkSession, models: list[tuple[str, dict]], frames, profile: str, seed: int) -> list[list[float]]:
    """The fold scores of each family and its parameters."""
    n_features, n_rows, k = len(PROFILE_FEATURES[profile]), frames[0][1].count(), len(frames)
    bins = [None] * k
    if any(family in ("tree", "forest") for family, _ in models):
        bins = side_by_side(spark, [partial(est.bins_for, tr) for _, tr, _ in frames], n_rows)

    def score(model: tuple[str, dict], fold: int) -> float:
        _, tr, va = frames[fold]
        return r2_of(fit_family(*model, tr, n_features, seed, bins[fold]).transform(va))

    scores = side_by_side(spark, [partial(score, model, fold) for model in models for fold in range(k)], n_rows)
    return [scores[i:i + k] for i in range(0, len(scores), k)]


def cross_validate(spark: SparkSession, rows: DataFrame, profile: str, family: str, params: dict,
                   k: int = 5, seed: int = 42) -> DataFrame:
    """R² on log price per fold, with the mean and population deviation across folds."""
    frames = fold_frames(rows, profile, k, seed)
    scores = _fold_scores(spark, [(family, params)], frames, profile, seed)[0]
    release(frames)
    mean = sum(scores) / k
    sd = math.sqrt(sum((s - mean) ** 2 for s in scores) / k)
    return spark.createDataFrame([(family, f, s, mean, sd) for f, s in enumerate(scores)],
                                 "model string, fold int, r2 double, mean_r2 double, std_r2 double")


def score_grid(spark: SparkSession, frames, profile: str, family: str, grid: list[dict], seed: int = 42):
    """Mean fold score of every combination, and the first best combination."""
    means = [sum(scores) / len(scores) for scores in _fold_scores(spark, [(family, params) for params in grid], frames, profile, seed)]
    best = means.index(max(means))
    table = spark.createDataFrame([(family, i, str(sorted(p.items())), m, i == best) for i, (p, m) in enumerate(zip(grid, means))],
                                  "model string, combo int, params string, mean_cv_r2 double, best boolean")
    return table, grid[best]


def grid_search(spark: SparkSession, rows: DataFrame, profile: str, family: str, grid: list[dict] | None = None,
                k: int = 5, seed: int = 42):
    """Cross-validated score of every combination; the first best is refitted on all rows.

    Returns (scores DataFrame, best params, refitted model, fitted features).
    """
    frames = fold_frames(rows, profile, k, seed)
    table, best = score_grid(spark, frames, profile, family, grid or GRIDS.get(family, [{}]), seed)
    release(frames)
    fm = FeatureModel.fit(rows, profile)
    full = with_label(fm.transform(rows)).cache()
    model = fit_family(family, best, full, len(PROFILE_FEATURES[profile]), seed)
    full.unpersist()
    return table, best, model, fm


def score_prices(model, feat: DataFrame, cap: float | None = None, raw_target: bool = False) -> DataFrame:
    """Predictions converted back to euros, with the actual price."""
    pred = model.transform(feat)
    back = F.col("prediction") if raw_target else F.exp(
        F.least(F.col("prediction"), F.lit(cap)) if cap is not None else F.col("prediction"))
    return pred.select("seq", F.col("price").alias("actual"), back.alias("predicted"))


def train_and_score(spark: SparkSession, data: SplitFeatures, profile: str, family: str, params: dict,
                    seed: int = 42, cap: float | None = None, raw_target: bool = False):
    """Fit on the training part; returns (test metrics in euros, model)."""
    model = fit_family(family, params, data.train, len(PROFILE_FEATURES[profile]), seed)
    metrics = regression_metrics(score_prices(model, data.test, cap, raw_target))
    return small(metrics.select(F.lit(family).alias("model"), F.lit(str(sorted(params.items()))).alias("params"), "*")), model


def compare_models(spark: SparkSession, data: SplitFeatures, frames, profile: str, families: dict[str, dict],
                   seed: int = 42, cap: float | None = None, raw_target: bool = False) -> DataFrame:
    """Test metrics and mean fold score of each family, ranked by test R²; the highest wins.

    ``data`` and ``frames`` (folds of its training rows) are made once and shared by all families.
    """
    models = list(families.items())
    tested = side_by_side(spark, [partial(train_and_score, spark, data, profile, *model, seed, cap, raw_target) for model in models],
                          frames[0][1].count())
    parts = [metrics.withColumn("cv_r2", F.lit(sum(cv) / len(cv)))
             for (metrics, _), cv in zip(tested, _fold_scores(spark, models, frames, profile, seed))]
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("r2"), "model")  # one row per family
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
            .withColumn("winner", F.col("rank") == 1))


def feature_importance(spark: SparkSession, model, features: list[str]) -> DataFrame:
    """Sorted feature importances of a tree model."""
    imp = model.featureImportances.toArray()
    rows = sorted(zip(features, (float(x) for x in imp)), key=lambda r: -r[1])
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")
