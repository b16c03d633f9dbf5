"""Random forests of deep regression trees, grown a subtree per task.

A level-by-level forest adds up statistics of every node over the whole cluster, which for hundreds of
trees with thousands of nodes each is far more than the training rows themselves.  Here only nodes of
more than ``ROWS_PER_TASK`` rows are split that way.  The rows of a smaller node are brought
together, and one task grows all that is below it.

Each tree draws its rows with repetition and tries some of the features at each split, which
lowers the squared error most.  The same rows give the same forest however they are partitioned.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.ml.boosting import BoostedTreesModel, Tree, bin_edges
from estatelens.ml.exchange import arrays, labelled_rows, spread_rows
from estatelens.session import ship_library, stage

#: Rows of a node that one task can hold.
ROWS_PER_TASK = 2_000_000
#: Rows that are packed together.
ROWS_PER_PACK = 50_000
#: Drawn rows that are on their way to the tasks at once.
ROWS_PER_SHUFFLE = 200_000_000
#: Sums that are held at once when a level is split.
CELLS = 1 << 21
#: Trees that the driver receives at once.
TREES_AT_ONCE = 25
MIN_ROWS = 2
BINS = 255
SUBTREE = "tree int, node int, feature array<int>, cut array<int>, below array<int>, value array<double>"


@dataclass
class Rows:
    """Rows drawn for one tree: a line of bins per feature, the label less about its mean, and how often each row was drawn."""

    bins: np.ndarray
    label: np.ndarray
    times: np.ndarray

    def pick(self, chosen: np.ndarray) -> Rows:
        return Rows(self.bins[:, chosen], self.label[chosen], self.times[chosen])


def node_sums(rows: Rows, at: np.ndarray, tried: np.ndarray, width: int) -> np.ndarray:
    """Number and sum of the labels per node, tried feature and bin; ``at`` is each row's node."""
    lines, labels = np.arange(len(at)), rows.times * rows.label
    found = np.empty((2, *tried.shape, width))
    for j in range(tried.shape[1]):
        cell = at.astype(np.int64) * width + rows.bins[tried[at, j], lines]
        for k, values in enumerate((rows.times, labels)):
            found[k, :, j] = np.bincount(cell, values, len(tried) * width).reshape(len(tried), width)
    return found


def best_splits(sums: np.ndarray, tried: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1: no split helps) and last lower bin of the split of each node that lowers the squared error most."""
    n, s = sums.cumsum(axis=3)
    all_n, all_s = n[:, :, -1:], s[:, :, -1:]
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = np.where((n >= MIN_ROWS) & (all_n - n >= MIN_ROWS), s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n, 0.0)
    gain = gain.reshape(len(tried), -1)
    best, nodes = gain.argmax(axis=1), np.arange(len(tried))
    feature, cut = np.divmod(best, sums.shape[-1])
    return np.where(gain[nodes, best] > 1e-9, tried[nodes, feature], -1), cut


def try_features(draw: np.random.Generator, nodes: int, features: int, tries: int) -> np.ndarray:
    return draw.random((nodes, features)).argsort(axis=1)[:, :tries]


def grow(rows: Rows, depth: int, tries: int, width: int, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Feature, cut, first child and value of every node of the tree over ``rows``, level by level."""
    at, nodes, made, levels = np.zeros(len(rows.label), np.int32), 1, 0, []
    for left in range(depth, -1, -1):
        n = np.bincount(at, rows.times, nodes)
        value = np.bincount(at, rows.times * rows.label, nodes) / n
        feature, cut, below = np.full(nodes, -1), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        levels.append((feature, cut, below, value))
        made += nodes
        large = np.flatnonzero(n >= 2 * MIN_ROWS) if left else []
        if not len(large):
            break
        # The rows of nodes that can be split, in the order of their nodes.
        place = np.full(nodes, -1)
        place[large] = np.arange(len(large))
        at = place[at]
        order = np.argsort(at, kind="stable")[np.count_nonzero(at < 0):]
        rows, at = rows.pick(order), at[order]
        tried = try_features(draw, len(large), len(rows.bins), tries)
        step = max(1, CELLS // (tries * width))
        for first in range(0, len(large), step):
            part = slice(*np.searchsorted(at, (first, first + step)))
            some = tried[first:first + step]
            inside = Rows(rows.bins[:, part], rows.label[part], rows.times[part])
            feature[large[first:first + step]], cut[large[first:first + step]] = best_splits(
                node_sums(inside, at[part] - first, some, width), some)
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        below[split] = made + 2 * np.arange(len(split))
        node = large[at]
        kept = np.flatnonzero(feature[node] >= 0)
        rows, node = rows.pick(kept), node[kept]
        at = below[node] - made + (rows.bins[feature[node], np.arange(len(node))] > cut[node])
        nodes = 2 * len(split)
    return tuple(map(np.concatenate, zip(*levels)))


@dataclass
class Crown:
    """The top of a tree: nodes whose rows are spread over the cluster, and the smaller ones below them."""

    tree: int
    feature: list[int] = field(default_factory=lambda: [-1])
    cut: list[int] = field(default_factory=lambda: [0])
    below: list[int] = field(default_factory=lambda: [0])
    depth: list[int] = field(default_factory=lambda: [0])
    large: list[int] = field(default_factory=list)
    tried: np.ndarray | None = None

    def draw(self, packed: tuple, seed: int) -> tuple[Rows, np.ndarray]:
        """The rows that the tree draws from a pack, and their nodes."""
        number, bins, label = packed
        times = np.random.default_rng([seed, self.tree, number]).poisson(1.0, len(label)).astype(np.uint8)
        rows = Rows(bins, label, times).pick(np.flatnonzero(times))
        top = Tree(*map(np.array, (self.feature, self.cut, self.below)), np.arange(len(self.feature)))
        return rows, top.predict(rows.bins.T)

    def sums(self, packed: tuple, seed: int, width: int) -> np.ndarray:
        rows, node = self.draw(packed, seed)
        place = np.full(len(self.feature), -1)
        place[self.large] = np.arange(len(self.large))
        inside = np.flatnonzero(place[node] >= 0)
        return node_sums(rows.pick(inside), place[node[inside]], self.tried, width)

    def split(self, sums: np.ndarray, most: int, depth: int) -> None:
        """Split the large nodes; of their children, those with more than ``most`` rows are the next large ones."""
        (features, cuts), parents, self.large = best_splits(sums, self.tried), self.large, []
        for i, (parent, feature, cut) in enumerate(zip(parents, features.tolist(), cuts.tolist())):
            if feature < 0:
                continue
            j = self.tried[i].tolist().index(feature)
            lower, both = sums[0, i, j, :cut + 1].sum(), sums[0, i, j].sum()
            self.feature[parent], self.cut[parent], self.below[parent] = feature, cut, len(self.feature)
            for n in (lower, both - lower):
                if n > most and self.depth[parent] + 1 < depth:
                    self.large.append(len(self.feature))
                for column, value in ((self.feature, -1), (self.cut, 0), (self.below, 0), (self.depth, self.depth[parent] + 1)):
                    column.append(value)


def join_tree(crown: Crown, subtrees: dict[int, tuple[np.ndarray, ...]], edges: list[np.ndarray], mean: float) -> Tree:
    """The whole tree: every open node of the crown becomes the root of the subtree grown from its rows."""
    parts = [[np.array(c) for c in (crown.feature, crown.cut, crown.below)] + [np.zeros(len(crown.feature))]]
    made = len(crown.feature)
    for node, columns in sorted(subtrees.items()):
        feature, cut, below, value = columns
        below = np.where(feature >= 0, below + made - 1, 0)
        for whole, own in zip(parts[0], (feature, cut, below, value)):
            whole[node] = own[0]
        parts.append([own[1:] for own in (feature, cut, below, value)])
        made += len(feature) - 1
    feature, cut, below, value = map(np.concatenate, zip(*parts))
    threshold = np.zeros(made)
    for f, ends in enumerate(edges):
        here = feature == f
        threshold[here] = ends[cut[here]]
    return Tree(feature.astype(np.int16), threshold, below.astype(np.int32), value + mean)


def centre(mean: float) -> float:
    """The mean without its last digits, which depend on the order in which the labels were added up."""
    return float(np.float32(mean))


def fit_deep_forest(train: DataFrame, n_trees: int, max_depth: int, seed: int = 42, rows_per_task: int = ROWS_PER_TASK) -> BoostedTreesModel:
    """Fit a forest on ``features`` and ``label``; it predicts the mean of its trees."""
    spark = train.sparkSession
    size = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    if not size["n"]:
        raise ValueError("there are no rows to train on")
    edges = bin_edges(train, BINS)
    width, tries, mean = max(map(len, edges)) + 1, max(1, math.isqrt(len(edges))), centre(size["mean"])
    ship_library(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [arrays(b) for b in batches if b.num_rows]
        if parts:
            x, y, _ = map(np.concatenate, zip(*parts))
            bins = np.stack([np.searchsorted(ends, x[:, f]).astype(np.uint8) for f, ends in enumerate(edges)])
            whole = TaskContext.get().partitionId(), bins, y - mean
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(whole)], pa.binary())], names=["rows"])

    packed = stage(spread_rows(labelled_rows(train), -(-size["n"] // ROWS_PER_PACK), seed).mapInArrow(pack, "rows binary"), "forest-rows")
    together = max(1, ROWS_PER_SHUFFLE // size["n"])
    trees = []
    for first in range(0, n_trees, together):
        crowns = [Crown(t) for t in range(first, min(n_trees, first + together))]
        split_large_nodes(packed, crowns, size["n"], rows_per_task, max_depth, len(edges), tries, width, seed)
        trees += grow_subtrees(packed, crowns, max_depth, tries, width, edges, mean, seed)
    return BoostedTreesModel(0.0, 1.0 / n_trees, trees)


def split_large_nodes(packed: DataFrame, crowns: list[Crown], n: int, most: int, depth: int, features: int, tries: int, width: int,
                      seed: int) -> None:
    """Split nodes of more than ``most`` rows by sums over the cluster, one job per level for all trees."""
    for crown in crowns:
        crown.large = [0] if n > most and depth else []
    while growing := [crown for crown in crowns if crown.large]:
        for crown in growing:
            crown.tried = try_features(np.random.default_rng([seed, crown.tree, len(crown.feature), 1]), len(crown.large), features, tries)

        def sums(row):
            rows = pickle.loads(row["rows"])
            return np.concatenate([crown.sums(rows, seed, width).ravel() for crown in growing])

        found = packed.rdd.map(sums).treeReduce(np.add)
        for crown in growing:
            own, found = np.split(found, [2 * crown.tried.size * width])
            crown.split(own.reshape(2, *crown.tried.shape, width), most, depth)


def grow_subtrees(packed: DataFrame, crowns: list[Crown], depth: int, tries: int, width: int, edges: list[np.ndarray], mean: float,
                  seed: int) -> list[Tree]:
    """Bring the rows of each open node together and grow what is below it."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (pickle.loads(r) for b in batches for r in b.column("rows").to_pylist()):
            for crown in crowns:
                drawn, at = crown.draw(rows, seed)
                for node in np.unique(at).tolist():
                    own = pickle.dumps(drawn.pick(np.flatnonzero(at == node)))
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([crown.tree], pa.int32()), "node": pa.array([node], pa.int32()),
                                                      "left": pa.array([depth - crown.depth[node]], pa.int32()),
                                                      "pack": pa.array([rows[0]], pa.int32()), "rows": pa.array([own], pa.binary())})

    def below(table: pa.Table) -> pa.Table:
        tree, node, left = (table.column(c)[0].as_py() for c in ("tree", "node", "left"))
        parts = [pickle.loads(r.as_py()) for r in table.sort_by("pack").column("rows")]
        rows = Rows(*(np.concatenate([getattr(part, c) for part in parts], axis=-1) for c in ("bins", "label", "times")))
        found = grow(rows, left, tries, width, np.random.default_rng([seed, tree, node]))
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.float64())
        return pa.table({"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()),
                         **{name: pa.array([column], pa.list_(kind)) for name, column, kind in zip(("feature", "cut", "below", "value"), found, kinds)}})

    open_nodes = sum(feature < 0 for crown in crowns for feature in crown.feature)
    dealt = packed.mapInArrow(deal, "tree int, node int, left int, pack int, rows binary").repartition(2 * open_nodes, "tree", "node")
    grown = stage(dealt.groupBy("tree", "node").applyInArrow(below, SUBTREE), "forest-trees")
    trees = []
    for first in range(0, len(crowns), TREES_AT_ONCE):
        some = {crown.tree: (crown, {}) for crown in crowns[first:first + TREES_AT_ONCE]}
        own = grown.filter(F.col("tree").between(min(some), max(some))).toArrow()
        columns = [own.column(c).combine_chunks() for c in ("feature", "cut", "below", "value")]
        for i, (tree, node) in enumerate(zip(own.column("tree").to_pylist(), own.column("node").to_pylist())):
            some[tree][1][node] = tuple(column[i].values.to_numpy() for column in columns)
        trees += [join_tree(crown, subtrees, edges, mean) for crown, subtrees in some.values()]
    return trees
