"""Deep forests: one tree against plain searches, large nodes split over the cluster, saving."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from estatelens.ml import deep_forest, evaluation
from estatelens.ml.boosting import BoostedTreesModel


def _data(spark, n, seed=5):
    """Made-up rows: a step in ``a``, a slope in ``b`` and noise."""
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 60, (n, 4)).astype(float)
    y = np.where(x[:, 0] > 17, 3.0, -1.0) + 0.05 * x[:, 1] + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, label double")
    return VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df), x, y


def _error(label, times):
    return (times * (label - np.average(label, weights=times)) ** 2).sum()


def test_every_split_is_the_best_one_of_its_rows():
    rng = np.random.default_rng(1)
    bins, label, times = rng.integers(0, 9, (2, 60)).astype(np.uint8), rng.normal(size=60), rng.integers(1, 3, 60)
    feature, cut, below, value = deep_forest.grow(deep_forest.Rows(bins, label, times), 3, 2, 9, rng)
    nodes = [(0, np.arange(60), 0)]
    for node, rows, depth in nodes:
        assert value[node] == pytest.approx(np.average(label[rows], weights=times[rows]))
        left = {(f, c): bins[f, rows] <= c for f in (0, 1) for c in range(9)}
        errors = {split: _error(label[rows[low]], times[rows[low]]) + _error(label[rows[~low]], times[rows[~low]])
                  for split, low in left.items() if min(times[rows[low]].sum(), times[rows[~low]].sum()) >= 2}
        assert (feature[node] < 0) == (depth == 3 or not errors)
        if feature[node] >= 0:
            assert errors[feature[node], cut[node]] == pytest.approx(min(errors.values()))
            low = left[feature[node], cut[node]]
            nodes += [(below[node], rows[low], depth + 1), (below[node] + 1, rows[~low], depth + 1)]
    assert len(nodes) == len(feature)


@pytest.mark.parametrize("most", [10_000, 150])
def test_forest_learns_whether_or_not_a_task_holds_all_rows(spark, monkeypatch, most):
    monkeypatch.setattr(deep_forest, "ROWS_PER_PACK", 400)
    df, x, y = _data(spark, 1500)
    model = deep_forest.fit_deep_forest(df, 12, 13, rows_per_task=most)
    assert len(model.trees) == 12
    assert 1 - ((model.predict_array(x) - y) ** 2).mean() / y.var() > 0.95
    again = deep_forest.fit_deep_forest(df.repartition(5), 12, 13, rows_per_task=most)
    assert np.allclose(model.predict_array(x), again.predict_array(x))


def test_a_saved_forest_gives_the_same_values(spark, tmp_path):
    df, x, _ = _data(spark, 200)
    model = evaluation.fit_family("forest", {"n_trees": 60, "max_depth": 15}, df, 4)
    assert isinstance(model, BoostedTreesModel)
    model.save(str(tmp_path / "forest"))
    saved = BoostedTreesModel.load(str(tmp_path / "forest"))
    assert len(saved.trees) == 60 and np.array_equal(saved.predict_array(x), model.predict_array(x))
