"""Estimators of the model families, all Spark ML regressors on a ``features`` vector.

* least squares and ridge (normal equations, ridge α converted per fit),
* a regression tree (variance reduction, at least 2 rows per side),
* a random forest of bootstrap trees with ⌊√p⌋ features tried per split,

Boosted trees (boosting.py) and the ReLU network (mlp.py) are trained by this package itself.

Trees bin continuous features.  ``bins_for`` gives codes and other whole numbers a bin
per value, so they are split exactly as a sort-based learner would.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bins per continuous feature, and the most that whole numbers can ask for: a node's statistics
# take 24 bytes a bin and feature.
MAX_BINS = 128
MOST_BINS = 1 << 12


def bins_for(feats: DataFrame) -> int:
    """Bins that keep all values of every whole-number feature apart.

    Features with fractions, or whole numbers over a span of ``MOST_BINS`` or more, do not count:
    they are cut at quantiles, into as many bins as the others need.
    """
    some = feats.select("features").first()
    if some is None:
        return MAX_BINS
    values = [F.col("x")[i] for i in range(len(some["features"]))]
    spans = feats.select(vector_to_array("features").alias("x")).agg(*[
        F.when(F.bool_and(v == F.rint(v)), F.max(v) - F.min(v) + 1) for v in values]).first()
    return max([MAX_BINS, *(int(span) + 1 for span in spans if span is not None and span < MOST_BINS)])


class RidgeEstimator:
    """Ridge regression with penalty α on the sum of squared slopes (α = 0 is least squares)."""

    def __init__(self, alpha: float = 1.0, labelCol: str = "label"):
        self.alpha = alpha
        self.labelCol = labelCol

    def copy(self, params: dict):
        return RidgeEstimator(params.get("alpha", self.alpha), self.labelCol)

    def fit(self, df: DataFrame):
        st = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(self.labelCol).alias("sd")).first()
        reg = self.alpha * (st["sd"] or 0.0) / st["n"] if self.alpha > 0 and st["n"] else 0.0
        return LinearRegression(featuresCol="features", labelCol=self.labelCol, solver="normal",
                                regParam=reg, elasticNetParam=0.0, standardization=False).fit(df)


def tree(max_depth: int = 5, seed: int = 42, label: str = "label", bins: int = MAX_BINS):
    return DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=max_depth,
                                 minInstancesPerNode=2, maxBins=bins, seed=seed)


def forest(n_trees: int = 20, max_depth: int = 5, n_features: int = 7, seed: int = 42, label: str = "label",
           bins: int = MAX_BINS):
    per_split = str(max(1, int(math.floor(math.sqrt(n_features)))))
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=n_trees, maxDepth=max_depth,
                                 minInstancesPerNode=2, featureSubsetStrategy=per_split, maxBins=bins,
                                 bootstrap=True, seed=seed)

