"""Gradient-boosted regression trees with penalties, a leaf limit and early stopping.

Each round fits a tree to what the earlier rounds leave over, and every row's remainder
is kept, so no round is ever fitted twice.  A round draws four fifths of the
rows and features.  Features are cut into bins once; a level of a tree needs one sum over all
rows of the remainders per node, feature and bin.  Up to ``ROWS_PER_TASK`` rows are trained on
in one task; more are cached over the cluster, and each of those sums is a short job.  A tree grows by levels and is cut back, best
split first, to the leaf limit, which gives the tree that growing by the best split would.

A leaf of n rows whose remainders add up to S predicts S / (n + L2), with S moved towards zero by L1.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from estatelens.ml.exchange import arrays, labelled_rows, spread_rows, train_together
from estatelens.session import checkpoint_dir, ship_library, stage

#: Feature, cut and first child of every node of a growing tree; the feature is -1 where it has not split.
Nodes = tuple[np.ndarray, np.ndarray, np.ndarray]

#: Rows of one task; each takes about 30 bytes and a byte or two per feature.
ROWS_PER_TASK = 2_000_000
#: Rows of a task that are worked on at once, few enough for the processor's cache.
ROWS_AT_ONCE = 1 << 16
#: Trees after which the cached remainders are written to the checkpoint folder, which keeps their lineage short.
TREES_PER_CHECKPOINT = 50
#: Trees that are saved and loaded at once.
TREES_PER_FILE = 50
SAVED_TREE = (("feature", pa.int32()), ("threshold", pa.float64()), ("below", pa.int32()), ("value", pa.float64()))
#: Rows from which the bins are read.
BIN_ROWS = 200_000
ROUNDS = pa.schema([("round", pa.int32()), ("fit_mse", pa.float64()), ("held_mse", pa.float64()), ("feature", pa.list_(pa.int32())),
                    ("threshold", pa.list_(pa.float64())), ("below", pa.list_(pa.int32())), ("value", pa.list_(pa.float64()))])


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the boosted trees; ``patience`` counts rounds without gain on held-out rows (0: never stop)."""

    rounds: int = 500
    lr: float = 0.05
    max_depth: int = 6
    max_leaves: int = 64
    min_rows: int = 3
    l1: float = 0.1
    l2: float = 1.0
    rows_share: float = 0.8
    features_share: float = 0.8
    patience: int = 0
    bins: int = 255


@dataclass
class Tree:
    """Nodes in the order of their making: a split sends rows up to ``threshold`` to ``below``, others to the next node.

    ``feature`` is -1 at a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = self.below[node] + (x[rows, self.feature[node]] > self.threshold[node])
        return self.value[at]


def shrink(total: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(total) * np.maximum(np.abs(total) - l1, 0.0)


def leaves_of(bins: np.ndarray, nodes: Nodes, at: np.ndarray | None = None) -> np.ndarray:
    """The node that each row ends in, from the root or from the nodes ``at`` on.

    Rows that have arrived stay where they are while the others go on, which is faster than picking out those others.
    """
    feature, cut, below = nodes
    n, split = bins.shape[1], feature >= 0
    at = np.zeros(n, np.int64) if at is None else at.copy()
    line = np.where(split, feature, 0).astype(np.int64) * n
    last = np.where(split, cut, np.iinfo(bins.dtype).max).astype(bins.dtype)
    following = np.where(split, below, np.arange(len(feature))).astype(np.int64)
    flat = bins.reshape(-1)
    for start in range(0, n, ROWS_AT_ONCE):
        some = at[start:start + ROWS_AT_ONCE]
        rows = np.arange(start, start + len(some))
        while split[some].any():
            some[:] = following[some] + (flat[line[some] + rows] > last[some])
    return at


@dataclass
class TrainingRows:
    """Rows that one task holds: a line of bins per feature, what the trees leave over, and which rows are held out."""

    bins: np.ndarray
    rest: np.ndarray
    held: np.ndarray
    task: int
    drawn: tuple | None = None

    def sums(self, number: int, features: np.ndarray, nodes: Nodes, first: int, width: int, share: float, seed: int,
             counted: np.ndarray | None = None) -> np.ndarray:
        """Squared remainders of the fitted and held-out rows, then the remainders and rows per node, feature and bin.

        The nodes are those from ``first`` on, or only the ``counted`` ones.  Only the rows drawn for round ``number`` enter them.
        """
        if self.drawn is None or self.drawn[0] != number:
            chosen = ~self.held & (np.random.default_rng([seed, number, self.task]).random(len(self.rest)) < share)
            self.drawn = number, chosen, None
        _, chosen, at = self.drawn
        at = leaves_of(self.bins, nodes, at)
        self.drawn = number, chosen, at
        counted = np.arange(first, len(nodes[0])) if counted is None else counted
        place = np.full(len(nodes[0]), -1)
        place[counted] = np.arange(len(counted)) * width
        level = len(counted)
        squares, tables = np.zeros(2), np.zeros((2, level, len(features), width))
        for start in range(0, len(at), ROWS_AT_ONCE):
            part = slice(start, start + ROWS_AT_ONCE)
            cells, rest = place[at[part]], self.rest[part]
            squares += np.bincount(self.held[part], rest * rest, 2)
            live = np.flatnonzero(chosen[part] & (cells >= 0))
            cells, rest = cells[live], rest[live]
            for j, f in enumerate(features):
                cell = cells + self.bins[f, part][live]
                tables[0, :, j] += np.bincount(cell, rest, level * width).reshape(level, width)
                tables[1, :, j] += np.bincount(cell, minlength=level * width).reshape(level, width)
        return np.concatenate([squares, tables.ravel()])

    def without(self, tree: Tree) -> TrainingRows:
        """The same rows after ``tree``, whose thresholds are bins, has taken its part."""
        at = leaves_of(self.bins, (tree.feature, tree.threshold, tree.below))
        return TrainingRows(self.bins, self.rest - tree.value[at], self.held, self.task)


class SpreadRows:
    """Training rows cached over the cluster: each sum is one job, which sends one small array per task."""

    def __init__(self, parts: RDD):
        self.parts, self.before, self.trees = parts.persist(StorageLevel.MEMORY_AND_DISK), None, 0

    def sums(self, *step) -> np.ndarray:
        found = self.parts.map(lambda rows: rows.sums(*step)).treeReduce(np.add, 1 if self.parts.getNumPartitions() <= 64 else 2)
        if self.before is not None:
            self.before.unpersist()
            self.before = None
        return found

    def without(self, tree: Tree) -> SpreadRows:
        after = SpreadRows(self.parts.map(lambda rows: rows.without(tree)))
        after.before, after.trees = self.parts, self.trees + 1
        if after.trees % TREES_PER_CHECKPOINT == 0:
            after.parts.checkpoint()
        return after


def grow_tree(tables: np.ndarray, sums: Callable[[Nodes, int, np.ndarray], np.ndarray], features: np.ndarray, edges: list[np.ndarray],
              p: BoostingParams) -> Tree:
    """One tree over binned ``features``, from the root's ``tables`` of remainders and rows; ``sums`` gives those of nodes further down.

    Only the child with fewer rows is added up; what its parent has besides belongs to the other child.
    """
    width = tables.shape[-1]
    totals, counts = [0.0], [0.0]
    feature, cut, below, gains = [-1], [0], [0], [0.0]
    first = 0
    for depth in range(1, p.max_depth + 1):
        level = len(totals) - first
        s, n = tables.cumsum(axis=3)
        all_s, all_n = s[:, :1, -1:], n[:, :1, -1:]
        if not first:
            totals[0], counts[0] = all_s.item(), all_n.item()
        score = lambda s, n: shrink(s, p.l1) ** 2 / (n + p.l2)
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = np.where((n >= p.min_rows) & (all_n - n >= p.min_rows), score(s, n) + score(all_s - s, all_n - n) - score(all_s, all_n), 0.0)
        gain = gain.reshape(level, -1)
        best = gain.argmax(axis=1)
        split = np.flatnonzero(gain[np.arange(level), best] > 1e-12)
        if not len(split):
            break
        start = len(totals)
        for k, i in enumerate(split.tolist()):
            j, b = divmod(int(best[i]), width)
            feature[first + i], cut[first + i], below[first + i], gains[first + i] = int(features[j]), b, start + 2 * k, gain[i, best[i]]
            totals += [s[i, j, b], all_s[i, 0, 0] - s[i, j, b]]
            counts += [n[i, j, b], all_n[i, 0, 0] - n[i, j, b]]
        for column, empty in ((feature, -1), (cut, 0), (below, 0), (gains, 0.0)):
            column += [empty] * (2 * len(split))
        if depth < p.max_depth:
            pairs = np.array(counts[start:]).reshape(-1, 2)
            fewer, each = pairs.argmin(axis=1), np.arange(len(split))
            found = sums((np.array(feature), np.array(cut), np.array(below)), start, start + 2 * each + fewer)
            both = np.empty((2, len(split), 2, *tables.shape[2:]))
            both[:, each, fewer], both[:, each, 1 - fewer] = found, tables[:, split] - found
            both[0][both[1] == 0] = 0.0  # nothing is left of a bin without rows, not even a rounding error
            tables = both.reshape(2, 2 * len(split), *tables.shape[2:])
        first = start
    return cut_back(feature, cut, below, gains, shrink(np.array(totals), p.l1) / (np.array(counts) + p.l2), edges, p.max_leaves)


def boost(rows: TrainingRows | SpreadRows, sizes: tuple[int, int], start: float, edges: list[np.ndarray], p: BoostingParams,
          seed: int) -> Iterator[tuple]:
    """Each round's number, errors on the fitted and held-out rows, and tree; round 0 is the mean, ``start``."""
    width = max(map(len, edges)) + 1
    root = np.array([-1]), np.array([0]), np.array([0])
    none = np.zeros(0)
    tree = Tree(none, none, none, np.array([start]))
    best, best_error = 0, math.inf
    for number in range(p.rounds + 1):
        draw = np.random.default_rng([seed, number + 1])
        features = np.sort(draw.permutation(len(edges))[:max(1, round(p.features_share * len(edges)))])

        def sums(nodes, first, counted=None):
            found = rows.sums(number + 1, features, nodes, first, width, p.rows_share, seed, counted)
            return found[:2], found[2:].reshape(2, -1, len(features), width)

        squares, tables = sums(root, 0)
        errors = [s / n if n else math.nan for s, n in zip(squares.tolist(), sizes)]
        yield number, *errors, tree.feature, tree.threshold, tree.below, tree.value
        if number and errors[1] < best_error:
            best, best_error = number, errors[1]
        if number == p.rounds or p.patience and number - best >= p.patience:
            break
        tree = grow_tree(tables, lambda *level: sums(*level)[1], features, edges, p)
        bins = np.array([np.searchsorted(edges[f], t) if f >= 0 else 0 for f, t in zip(tree.feature, tree.threshold)])
        rows = rows.without(Tree(tree.feature, bins, tree.below, p.lr * tree.value))


def cut_back(feature, cut, below, gains, values, edges: list[np.ndarray], max_leaves: int) -> Tree:
    """Keep the splits with the largest gains, from the root on, until there are ``max_leaves`` leaves."""
    order, nodes, queue, leaves = {0: 0}, [[-1, 0.0, 0, values[0]]], [(-gains[0], 0)], 1
    while queue and leaves < max_leaves:
        _, i = heapq.heappop(queue)
        if feature[i] < 0:
            continue
        nodes[order[i]][:3] = [feature[i], edges[feature[i]][cut[i]], len(nodes)]
        for child in (below[i], below[i] + 1):
            order[child] = len(nodes)
            nodes.append([-1, 0.0, 0, values[child]])
            heapq.heappush(queue, (-gains[child], child))
        leaves += 1
    feature, threshold, below, value = map(np.array, zip(*nodes))
    return Tree(feature.astype(np.int64), threshold, below.astype(np.int64), value)


class BoostedTreesModel:
    """Trees whose predictions, times ``rate``, are added to ``start``: boosted ones, or a forest whose rate is one over its trees."""

    def __init__(self, start: float, rate: float, trees: list[Tree]):
        self.start, self.rate, self.trees = start, rate, trees

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        return self.start + self.rate * sum((tree.predict(x) for tree in self.trees), np.zeros(len(x)))

    def transform(self, df: DataFrame) -> DataFrame:
        ship_library(df.sparkSession)
        model = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def predict(xs: pd.Series) -> pd.Series:
            return pd.Series(model.value.predict_array(np.stack(xs.to_numpy())) if len(xs) else np.zeros(0))

        return df.withColumn("prediction", predict(vector_to_array("features")))

    def save(self, path: str) -> None:
        """Write one row per tree, some trees at a time; row 0 holds the start value and the rate."""
        spark = SparkSession.active()
        none = np.zeros(0)
        rows = [Tree(none, np.array([self.start, self.rate]), none, none), *self.trees]
        for first in range(0, len(rows), TREES_PER_FILE):
            some = rows[first:first + TREES_PER_FILE]
            table = pa.table({"tree": pa.array(range(first, first + len(some)), pa.int32()), **{
                name: pa.array([getattr(tree, name) for tree in some], pa.list_(kind)) for name, kind in SAVED_TREE}})
            spark.createDataFrame(table).coalesce(1).write.mode("append" if first else "overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> BoostedTreesModel:
        saved = SparkSession.active().read.parquet(path)
        rows = []
        while len(part := saved.filter(F.col("tree").between(len(rows), len(rows) + TREES_PER_FILE - 1)).orderBy("tree").toArrow()):
            columns = [part.column(name).combine_chunks() for name, _ in SAVED_TREE]
            rows += [Tree(*(column[i].values.to_numpy() for column in columns)) for i in range(len(part))]
        return cls(*rows[0].threshold.tolist(), rows[1:])


def bin_edges(df: DataFrame, bins: int, most: int = BIN_ROWS) -> list[np.ndarray]:
    """Upper ends of each feature's bins: its values, or quantiles if it has more values than bins.

    They are read from about ``most`` rows, chosen by a hash of their features, so the same rows give the same
    bins however they are partitioned.  The trees themselves learn from all rows.
    """
    features = df.select(vector_to_array("features").alias("x"))
    share = min(1.0, most / max(1, features.count()))
    rows = features.filter(F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow().column("x").combine_chunks()
    columns = rows.flatten().to_numpy().reshape(len(rows), -1).T
    points = np.arange(1, bins + 1) / bins
    found = [np.unique(column) for column in columns]
    return [(v if len(v) <= bins else np.unique(np.quantile(c, points, method="inverted_cdf")))[:-1] for v, c in zip(found, columns)]


def fit_boosted(train: DataFrame, params: BoostingParams, seed: int = 42) -> tuple[BoostedTreesModel, list[tuple[float, float]]]:
    """Fit boosted trees on ``features`` and ``label``; rows with ``is_valid``, if there is such a column, are held out.

    With ``patience``, training stops once that many rounds have brought no gain on the held-out rows, and the
    trees up to the best round are kept.  Returns the model and the mean squared errors on fitted and held-out
    rows (NaN without any) after each round, round 0 being the mean.
    """
    held = F.col("is_valid") if "is_valid" in train.columns else F.lit(False)
    fitted = train.filter(~held)
    if fitted.isEmpty():
        raise ValueError("there are no rows to train on")
    edges = bin_edges(fitted, params.bins)
    kind = np.uint8 if max(map(len, edges)) < 256 else np.uint16
    size = train.agg(F.count_if(~held).alias("fitted"), F.count_if(held).alias("held"),
                     F.avg(F.when(~held, F.col("label"))).alias("start")).first()
    sizes = size["fitted"], size["held"]

    def binned(x, y, held, task, start):
        return TrainingRows(np.stack([np.searchsorted(e, x[:, f]).astype(kind) for f, e in enumerate(edges)]), y - start, held, task)

    if sum(sizes) <= ROWS_PER_TASK:
        def alone(x, y, held, total, task):
            start = y[~held].sum() / sizes[0]
            for row in boost(binned(x, y, held, task, start), sizes, start, edges, params, seed):
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, ROUNDS)], schema=ROUNDS)

        found = sorted(train_together(train, alone, from_arrow_schema(ROUNDS), ROWS_PER_TASK, seed, held_out=held).collect())
    else:
        def pack(batches):
            task = TaskContext.get().partitionId()
            none = np.zeros((0, len(edges))), np.zeros(0), np.zeros(0, bool)
            parts = [binned(*part, task, start) for part in (none, *(arrays(b) for b in batches if b.num_rows))]
            whole = TrainingRows(*(np.concatenate([getattr(part, name) for part in parts], axis=-1) for name in ("bins", "rest", "held")), task)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(whole)], pa.binary())], names=["rows"])

        start = size["start"]
        cores = train.sparkSession.sparkContext.defaultParallelism
        tasks = cores * -(-sum(sizes) // (cores * ROWS_PER_TASK))
        checkpoint_dir(train.sparkSession)
        ship_library(train.sparkSession)
        packed = stage(spread_rows(labelled_rows(train, "label", held), tasks, seed).mapInArrow(pack, "rows binary"), "boosting-rows")
        found = list(boost(SpreadRows(packed.rdd.map(lambda row: pickle.loads(row["rows"]))), sizes, start, edges, params, seed))
    errors = [tuple(row[1:3]) for row in found]
    trees = [Tree(*map(np.array, row[3:])) for row in found[1:]]
    return BoostedTreesModel(found[0][-1][0], params.lr, trees[:best_round(errors)] if params.patience else trees), errors


def best_round(errors: list[tuple[float, float]]) -> int:
    """The round after the mean with the lowest error on held-out rows, the earliest of equals."""
    return min(range(1, len(errors)), key=lambda i: (errors[i][1], i))
