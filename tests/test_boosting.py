"""Boosted trees against closed forms and plain searches, and training spread over tasks."""

import os
import time

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from estatelens.ml import boosting, evaluation, mlp
from estatelens.ml.boosting import BoostedTreesModel, BoostingParams, fit_boosted

ALL = {"rows_share": 1.0, "features_share": 1.0}


def _data(spark, n, seed=3):
    """Made-up rows: a step in ``a``, a slope in ``b`` and noise."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 40, (n, 2)).astype(float)
    y = np.where(x[:, 0] > 17, 3.0, -1.0) + 0.05 * x[:, 1] + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, label double")
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df), x, y


def test_one_split_matches_the_closed_form(spark):
    df, x, y = _data(spark, 200)
    p = BoostingParams(rounds=1, lr=1.0, max_depth=1, l1=0.7, l2=2.0, min_rows=5, **ALL)
    model, errors = fit_boosted(df, p)
    rest = y - y.mean()
    value = lambda r: np.sign(r.sum()) * max(abs(r.sum()) - 0.7, 0) / (len(r) + 2.0)
    gain = lambda r: max(abs(r.sum()) - 0.7, 0) ** 2 / (len(r) + 2.0)
    splits = [(gain(rest[x[:, f] <= t]) + gain(rest[x[:, f] > t]), f, t) for f in (0, 1) for t in np.unique(x[:, f])
              if 5 <= (x[:, f] <= t).sum() <= len(y) - 5]
    _, f, t = max(splits)
    below = x[:, f] <= t
    want = y.mean() + np.where(below, value(rest[below]), value(rest[~below]))
    assert np.allclose(model.predict_array(x), want)
    assert errors[1][0] == pytest.approx(((y - want) ** 2).mean())


def test_no_split_leaves_the_mean(spark):
    df, x, y = _data(spark, 50)
    model, errors = fit_boosted(df, BoostingParams(rounds=2, lr=0.5, min_rows=26, l1=0.0, **ALL))
    assert np.allclose(model.predict_array(x), y.mean()) and errors[2][0] == pytest.approx(y.var())


def test_leaf_limit_keeps_the_best_splits(spark):
    df, x, _ = _data(spark, 400)
    full, small = (fit_boosted(df, BoostingParams(rounds=1, lr=1.0, max_depth=5, max_leaves=n, **ALL))[0] for n in (64, 4))
    assert (small.trees[0].feature < 0).sum() == 4 < (full.trees[0].feature < 0).sum()
    # Growing one leaf at a time by the largest gain ends with the same four groups of rows, each a union of full leaves.
    groups = {}
    for leaf, value in zip(full.predict_array(x), small.predict_array(x)):
        groups.setdefault(leaf, set()).add(value)
    assert all(len(values) == 1 for values in groups.values())


def test_tasks_together_fit_what_one_fits(spark, monkeypatch):
    df, x, _ = _data(spark, 300)
    p = BoostingParams(rounds=2, lr=0.5, max_depth=2, **ALL)
    alone = fit_boosted(df, p)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 120)
    together = fit_boosted(df.repartition(5), p)
    assert np.allclose(alone[0].predict_array(x), together[0].predict_array(x)) and np.allclose(alone[1], together[1], equal_nan=True)
    scores = []
    for rows in (1000, 160):
        monkeypatch.setattr(mlp, "ROWS_PER_TASK", rows)
        scores.append(evaluation.r2_of(mlp.MLPRegressor(hidden=8, epochs=8, batch=8).fit(df).transform(df)))
    assert min(scores) > 0.5 and abs(scores[0] - scores[1]) < 0.15


def test_rounds_over_many_tasks_are_short(spark, monkeypatch):
    df, _, _ = _data(spark, 400)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 60)
    took = []
    for rounds in (1, 9):
        start = time.monotonic()
        assert len(fit_boosted(df, BoostingParams(rounds=rounds, max_depth=6, **ALL))[0].trees) == rounds
        took.append(time.monotonic() - start)
    assert took[1] - took[0] < 8 * 3  # a level that waits for a barrier takes a second, so a round took seven


def test_sums_of_a_level():
    """Made-up bins: the tables of both children of a split against plain counts."""
    rng = np.random.default_rng(1)
    bins, rest = rng.integers(0, 9, (3, 500)).astype(np.uint8), rng.normal(size=500)
    rows = boosting.TrainingRows(bins, rest, np.zeros(500, bool), 0)
    nodes = np.array([1, -1, -1]), np.array([4, 0, 0]), np.array([1, 0, 0])
    squares, tables = np.split(rows.sums(1, np.arange(3), nodes, 1, 9, 1.0, 42), [2])
    sides = bins[1] <= 4, bins[1] > 4
    want = [[[np.bincount(b[side], weights[side], 9) for b in bins] for side in sides] for weights in (rest, np.ones(500))]
    assert np.allclose(tables.reshape(2, 2, 3, 9), want) and np.allclose(squares, [(rest ** 2).sum(), 0])


def test_one_child_of_each_split_is_added_up():
    """Made-up bins: a tree grown from half of the nodes' sums is the one grown from all of them."""
    rng = np.random.default_rng(2)
    bins, asked = rng.integers(0, 9, (3, 2000)).astype(np.uint8), []
    rows = boosting.TrainingRows(bins, np.sin(bins[0]) + bins[1] * (bins[2] > 4) + rng.normal(size=2000), np.zeros(2000, bool), 0)
    features, edges = np.arange(3), [np.arange(8.0)] * 3

    def tables(nodes, first, counted=None):
        return rows.sums(1, features, nodes, first, 9, 1.0, 42, counted)[2:].reshape(2, -1, 3, 9)

    def few(nodes, first, counted):
        asked.append((len(nodes[0]) - first, len(counted)))
        return tables(nodes, first, counted)

    root = tables((np.array([-1]), np.array([0]), np.array([0])), 0)
    grown = boosting.grow_tree(root, few, features, edges, BoostingParams(max_depth=4, **ALL))
    rows.drawn = None
    whole = boosting.grow_tree(root, lambda nodes, first, counted: tables(nodes, first)[:, counted - first], features, edges,
                               BoostingParams(max_depth=4, **ALL))
    assert asked == [(2 * n, n) for _, n in asked] and len(asked) == 3
    at = grown.predict(bins.T)
    assert np.allclose(at, whole.predict(bins.T))
    for value in np.unique(at):  # every leaf predicts from its own rows
        rest = rows.rest[at == value]
        assert value == pytest.approx(boosting.shrink(rest.sum(), 0.1) / (len(rest) + 1.0))


def test_early_stop_over_many_tasks(spark, monkeypatch):
    df, _, _ = _data(spark, 300)
    held = evaluation.add_validation_slice(df.withColumn("seq", df["a"] * 1000 + df["b"]))
    p = BoostingParams(rounds=40, lr=0.5, max_depth=3, patience=3, **ALL)
    alone = fit_boosted(held, p)[1]
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 60)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert np.allclose(fit_boosted(held, p)[1], alone)


def test_training_stops_after_its_patience(spark, tmp_path):
    df, _, _ = _data(spark, 300)
    held = evaluation.add_validation_slice(df.withColumn("seq", df["a"] * 1000 + df["b"]))
    model, errors = fit_boosted(held, BoostingParams(rounds=200, lr=0.5, patience=3))
    best = min(range(1, len(errors)), key=lambda i: errors[i][1])
    assert len(model.trees) == best and len(errors) - 1 == best + 3 < 200
    model.save(f"{tmp_path}/model")
    again = BoostedTreesModel.load(f"{tmp_path}/model").transform(df).select("prediction").collect()
    assert again == model.transform(df).select("prediction").collect()


def test_bins_do_not_depend_on_partitions(spark):
    df, x, _ = _data(spark, 500)
    for bins in (64, 7):
        few, many = (boosting.bin_edges(df.repartition(n), bins) for n in (1, 7))
        assert all(np.array_equal(a, b) and len(a) < bins for a, b in zip(few, many))
    assert np.array_equal(boosting.bin_edges(df, 64)[0], np.unique(x[:, 0])[:-1])


def test_no_rows(spark):
    df, _, _ = _data(spark, 3)
    with pytest.raises(ValueError):
        fit_boosted(df.limit(0), BoostingParams())
