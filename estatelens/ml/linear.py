"""Least-squares and ridge fits of log price with Spark ML's normal-equation solver.

The solver builds the Gram matrix of the features in one distributed pass and
solves the small system on the driver, so the cost is one scan of the data.
Ridge's penalty α on the sum of squared slopes is converted to Spark's
``regParam``, which is scaled by the label's deviation and the row count.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _assembled(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error").transform(df)


def fit_linear(df: DataFrame, features: list[str], label: str = "label", alpha: float = 0.0):
    """Fit label ~ intercept + features minimising SSE + α‖w‖²; returns the Spark model."""
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
    n, sd = stats["n"], stats["sd"] or 0.0
    reg = alpha * sd / n if alpha > 0 and n else 0.0
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=reg,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return lr.fit(_assembled(df, features))


def coefficient_table(spark: SparkSession, model, features: list[str], name: str = "term",
                      intercept: bool = True) -> DataFrame:
    """The fitted intercept and slopes as a (term, coef) table."""
    rows = ([("intercept", float(model.intercept))] if intercept else []) + [
        (f, float(c)) for f, c in zip(features, model.coefficients.toArray())]
    return spark.createDataFrame(rows, f"{name} string, coef double")
