"""One-hidden-layer ReLU network for price regression, trained data-parallel.

Spark ML has a perceptron classifier only.  This regressor z-scores the
features and the target, initialises weights with He's rule, and runs
mini-batch SGD on squared error with the rate multiplied by 0.6 every 10
epochs.  All epochs run in one job: every task passes over its own rows, and after
each epoch the tasks average their weights by row count (parameter averaging,
Zinkevich et al. 2010).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.ml.exchange import train_together
from estatelens.session import ship_library

ROWS_PER_TASK = 250_000


def _forward(x, w1, b1, w2, b2):
    h = np.maximum(x @ w1 + b1, 0.0)
    return h, h @ w2 + b2


def gradients(x, y, w1, b1, w2, b2):
    """Mean squared-error gradients of one mini-batch (half the squared error per row)."""
    h, out = _forward(x, w1, b1, w2, b2)
    err = out - y
    n = len(y)
    g_w2 = h.T @ err / n
    g_b2 = err.mean()
    dh = np.outer(err, w2) * (h > 0)
    g_w1 = x.T @ dh / n
    g_b1 = dh.mean(axis=0)
    return g_w1, g_b1, g_w2, g_b2


def _pack(w1, b1, w2, b2):
    return np.concatenate([w1.ravel(), b1, w2, [b2]])


def _unpack(theta, p, h):
    i = p * h
    return theta[:i].reshape(p, h), theta[i:i + h], theta[i + h:i + 2 * h], float(theta[i + 2 * h])


class MLPModel:
    def __init__(self, theta, p, hidden, x_mean, x_sd, y_mean, y_sd, featuresCol="features"):
        self.theta, self.p, self.hidden = np.asarray(theta), p, hidden
        self.x_mean, self.x_sd = np.asarray(x_mean), np.asarray(x_sd)
        self.y_mean, self.y_sd = y_mean, y_sd
        self.featuresCol = featuresCol

    def predict_array(self, x):
        w1, b1, w2, b2 = _unpack(self.theta, self.p, self.hidden)
        _, out = _forward((x - self.x_mean) / self.x_sd, w1, b1, w2, b2)
        return out * self.y_sd + self.y_mean

    def transform(self, df: DataFrame) -> DataFrame:
        ship_library(df.sparkSession)
        model = self

        @F.pandas_udf(T.DoubleType())
        def predict(xs: pd.Series) -> pd.Series:
            x = np.stack(xs.to_numpy()) if len(xs) else np.zeros((0, model.p))
            return pd.Series(model.predict_array(x))

        return df.withColumn("prediction", predict(vector_to_array(F.col(self.featuresCol))))


class MLPRegressor:
    """Estimator with ``fit(df)`` on a ``features`` vector and a ``label`` column."""

    def __init__(self, hidden: int = 24, epochs: int = 30, lr: float = 0.05, batch: int = 32,
                 seed: int = 42, decay: float = 0.6, decay_every: int = 10, labelCol: str = "label"):
        self.hidden, self.epochs, self.lr, self.batch = hidden, epochs, lr, batch
        self.seed, self.decay, self.decay_every, self.labelCol = seed, decay, decay_every, labelCol

    def fit(self, df: DataFrame) -> MLPModel:
        s = self

        def train(x, y, held, total, task):
            data, p, h = np.column_stack([x, y]), x.shape[1], s.hidden
            sums = total(np.stack([data.sum(axis=0), np.full(p + 1, float(len(y)))]))
            n, mean = sums[1, 0], sums[0] / sums[1]
            sd = np.sqrt(total(((data - mean) ** 2).sum(axis=0)) / max(1, n - 1))
            sd[sd == 0] = 1.0
            data = (data - mean) / sd
            rng = np.random.default_rng(s.seed)
            theta = _pack(rng.normal(0, np.sqrt(2.0 / p), (p, h)), np.zeros(h), rng.normal(0, np.sqrt(2.0 / h), h), 0.0)
            for epoch in range(s.epochs):
                rate = s.lr * (s.decay ** (epoch // s.decay_every))
                w1, b1, w2, b2 = _unpack(theta, p, h)
                order = np.random.default_rng([s.seed, epoch, task]).permutation(len(data))
                for start in range(0, len(order), s.batch):
                    rows = data[order[start:start + s.batch]]
                    g = gradients(rows[:, :p], rows[:, p], w1, b1, w2, b2)
                    w1, b1, w2, b2 = w1 - rate * g[0], b1 - rate * g[1], w2 - rate * g[2], b2 - rate * g[3]
                theta = total(_pack(w1, b1, w2, b2) * len(data)) / n
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (theta, mean, sd)], names=["theta", "mean", "sd"])

        found = train_together(df, train, "theta array<double>, mean array<double>, sd array<double>", ROWS_PER_TASK, s.seed,
                               s.labelCol).first()
        *x_mean, y_mean = found["mean"]
        *x_sd, y_sd = found["sd"]
        return MLPModel(found["theta"], len(x_mean), s.hidden, x_mean, x_sd, y_mean, y_sd)
