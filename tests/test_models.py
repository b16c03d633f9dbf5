"""Model checks against NumPy, finite differences and additivity, on generated rows."""

import itertools
import os
import threading

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from estatelens.ml import estimators as est
from estatelens.ml import evaluation as ev
from estatelens.ml import linear as ln
from estatelens.ml.metrics import regression_metrics
from estatelens.ml.mlp import MLPRegressor, _pack, _unpack, gradients


def _data(spark, n=300, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "seq long, a double, b double, c double, label double")
    return df, x, y


def test_ols_and_ridge_match_numpy(spark):
    df, x, y = _data(spark)
    m = ln.fit_linear(df, ["a", "b", "c"], "label", 0.0)
    a = np.c_[np.ones(len(x)), x]
    ref = np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose([m.intercept, *m.coefficients.toArray()], ref, atol=1e-8)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    zdf = spark.createDataFrame([(float(y[i]), *map(float, z[i])) for i in range(len(y))], "label double, a double, b double, c double")
    r = ln.fit_linear(zdf, ["a", "b", "c"], "label", 5.0)
    w = np.linalg.solve(z.T @ z + 5.0 * np.eye(3), z.T @ (y - y.mean()))
    assert np.allclose(r.coefficients.toArray(), w, atol=1e-8)
    assert abs(r.intercept - y.mean()) < 1e-8


def test_metrics_constant_target(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "actual double, predicted double")
    row = regression_metrics(df).first()
    assert row["r2"] == 0.0 and row["mae"] == 1.0 and row["mape"] == 20.0


def test_tree_tries_every_threshold_between_codes(spark):
    rng = np.random.default_rng(3)
    code = rng.permutation(np.r_[np.arange(900), rng.integers(0, 900, 2100)]).astype(float)
    y = np.where(code < 413, 0.0, 1.0) + rng.normal(scale=0.05, size=len(code))
    rows = spark.createDataFrame([(a, b, float(c)) for a, b, c in zip(code.tolist(), rng.normal(size=len(code)).tolist(), y)],
                                 "code double, other double, label double")
    feats = VectorAssembler(inputCols=["code", "other"], outputCol="features").transform(rows)
    model = ev.fit_family("tree", {"max_depth": 1}, feats, 2)

    def error(cut):
        return sum(((part - part.mean()) ** 2).sum() for part in (y[code <= cut], y[code > cut]))

    best = min((c + 0.5 for c in range(1, 898)), key=error)
    split = model._java_obj.rootNode().split()
    assert (split.featureIndex(), split.threshold()) == (0, best)


def test_mlp_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p, h = 3, 4
    x, y = rng.normal(size=(6, p)), rng.normal(size=6)
    theta = _pack(rng.normal(size=(p, h)), rng.normal(size=h), rng.normal(size=h), 0.3)

    def loss(t):
        w1, b1, w2, b2 = _unpack(t, p, h)
        out = np.maximum(x @ w1 + b1, 0) @ w2 + b2
        return 0.5 * np.mean((out - y) ** 2)

    g = _pack(*gradients(x, y, *_unpack(theta, p, h)))
    num = np.array([(loss(theta + e) - loss(theta - e)) / 2e-6 for e in np.eye(len(theta)) * 1e-6])
    assert np.allclose(g, num, atol=1e-5)


def test_mlp_beats_the_mean(spark):
    df, _, y = _data(spark, 400)
    feats = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = MLPRegressor(hidden=8, epochs=30, lr=0.05, batch=32).fit(feats)
    pred = np.array([r["prediction"] for r in model.transform(feats).orderBy("seq").collect()])
    assert np.mean((pred - y) ** 2) < 0.5 * np.var(y)


def test_reloaded_model_predicts_the_same(spark, tmp_path):
    df, _, _ = _data(spark, 150)
    feats = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = est.tree(4).fit(feats)
    from pyspark.ml.regression import DecisionTreeRegressionModel
    from estatelens.session import scratch_path
    path = scratch_path(spark, "test-tree")
    model.save(path)
    again = DecisionTreeRegressionModel.load(path)
    a = [r["prediction"] for r in model.transform(feats).orderBy("seq").collect()]
    b = [r["prediction"] for r in again.transform(feats).orderBy("seq").collect()]
    assert a == b


def test_profile_features_as_pipeline_stage(spark):
    import os
    from pyspark.ml import Pipeline
    from estatelens.ml.features import ProfileFeatures
    from estatelens.operators.listings import training_rows
    from estatelens.sources.tables import adverts
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cols = ["seq", "price", "area_m2", "land_m2", "year_built", "rooms", "energy_class", "building_type",
            "location", "municipality"]
    rows = training_rows(adverts(spark, root), cols).withColumn("label", F.log("price"))
    model = Pipeline(stages=[ProfileFeatures("models"), est.tree(3)]).fit(rows)
    scored = model.transform(rows)
    assert scored.filter(F.col("prediction").isNull()).count() == 0
    assert scored.count() == rows.count()


def test_library_is_shipped_once(spark):
    """Python steps hand the package to the executors once per Spark context."""
    import os
    import zipfile
    from pyspark import SparkFiles
    from estatelens.session import ship_library
    ship_library(spark)
    ship_library(spark)
    archive = os.path.join(SparkFiles.getRootDirectory(), "estatelens.zip")
    assert os.path.exists(archive)
    names = zipfile.ZipFile(archive).namelist()
    assert "estatelens/__init__.py" in names and "estatelens/ml/mlp.py" in names
    assert spark.sparkContext._estatelens_shipped


def test_fits_on_many_rows_run_one_after_another(spark):
    running, most = [], []

    def call():
        running.append(1)
        most.append(len(running))
        running.pop()

    ev.side_by_side(spark, [call] * 20, ev.ROWS_AT_ONCE)
    assert most == [1] * 20
