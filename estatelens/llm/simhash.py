"""SimHash fingerprints and the exact search for near-equal ones in vantage-point trees.

Fingerprints at most r bits apart differ in at most floor(r / 3) bits on one of
three parts of the fingerprint.  One vantage-point tree per part therefore
searches with that smaller radius: a node splits its fingerprints by their
distance from a vantage point, and the triangle inequality proves the other
side empty unless a fingerprint lies within the radius of the boundary.  The
tops of the trees cut the fingerprints into shards.  A fingerprint resides in
one shard per tree and visits those that its boundaries overlap, so every
pair within r bits meets in some shard, where all 64 bits are compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components, spread_groups
from estatelens.session import ship_library, stage

PARTS = tuple(np.uint64(m) for m in (0x1FFFFF, 0x1FFFFF << 21, 0x3FFFFF << 42))
SHARD_SIZE = 4096
MOST_MEMBERS = 1 << 17
SAMPLE_PER_SHARD = 64
MAX_DEPTH = 16
_CHUNK = 1 << 18


def fingerprint(text: bytes, words: int = 4) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, repeats included."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    ones = np.zeros(64, np.int64)
    spans = zip(starts[:n].tolist(), ends[min(words, len(found)) - 1:].tolist())
    for at in range(0, n, _CHUNK):
        size = min(_CHUNK, n - at)
        h = np.fromiter((digest(joined[a:b]) for (a, b), _ in zip(spans, range(size))), "<u8", size)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = 4) -> DataFrame:
    """One row (``id``, ``bits``) per document; ``bits`` holds the fingerprint as a signed long."""
    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "bits"])

    ship_library(documents.sparkSession)
    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(hashed, "id long, bits long"))


@dataclass
class Tree:
    """Top of a vantage-point tree: a complete binary tree in heap order."""

    part: np.uint64
    reach: int
    points: np.ndarray
    bounds: np.ndarray
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, part: np.uint64, reach: int, depth: int, seed: int) -> Tree:
        """Choose vantage points and median distances from a sample; any choice gives exact results."""
        rng = np.random.default_rng(seed)
        points = rng.integers(0, 1 << 63, 1 << depth, dtype=np.uint64)
        bounds = np.full(1 << depth, int(part).bit_count() // 2, dtype=np.int64)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            own = parts.pop(node, sample[:0])
            if len(own):
                best = None
                for point in rng.choice(own, 8):
                    d = np.bitwise_count((own ^ point) & part).astype(np.int64)
                    bound = int(np.median(d))
                    for bound in (bound - 1, bound):
                        inside = np.count_nonzero(d <= bound)
                        edge = np.count_nonzero((d > bound) & (d <= bound + reach))
                        cost = max(inside, len(own) - inside) + edge
                        if best is None or cost < best[0]:
                            best = cost, point, bound, d
                _, points[node], bounds[node], d = best
                parts[2 * node], parts[2 * node + 1] = own[d <= bounds[node]], own[d > bounds[node]]
        return cls(part, reach, points, bounds, depth)

    def route(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaf, index into ``bits`` and whether it only visits, for every shard that must see it."""
        node, row = np.ones(len(bits), np.int64), np.arange(len(bits))
        visits = np.zeros(len(bits), bool)
        for _ in range(self.depth):
            d = np.bitwise_count((bits[row] ^ self.points[node]) & self.part).astype(np.int64)
            bound = self.bounds[node]
            outside = d > bound
            # Each pair across a boundary must meet once: residents cross it inwards only.
            cross = np.where(outside, d - self.reach <= bound, visits & (d + self.reach > bound))
            node, row, visits = (np.concatenate([2 * node + outside, 2 * node[cross] + ~outside[cross]]),
                                 np.concatenate([row, row[cross]]),
                                 np.concatenate([visits, np.ones(np.count_nonzero(cross), bool)]))
        return node - (1 << self.depth), row, visits


def shard_links(bits: np.ndarray, visits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard which chains of close pairs connect.

    Spreads from one fingerprint to all close ones not yet reached, so a dense
    group of n yields n - 1 links.  Visitors are not searched for on their own
    account: their pairs among each other belong to other shards.
    """
    home, guests = bits[~visits], bits[visits]
    source, target = [], []
    while len(home):
        front, home = [(home[0], False)], home[1:]
        while front:
            x, guest = front.pop()
            near = np.bitwise_count(home ^ x) <= max_bits
            found = home[near]
            if len(found):
                home = home[~near]
                front += [(y, False) for y in found]
            if not guest:
                near = np.bitwise_count(guests ^ x) <= max_bits
                if near.any():
                    found = np.concatenate([found, guests[near]])
                    front += [(y, True) for y in guests[near]]
                    guests = guests[~near]
            source += [x] * len(found)
            target += found.tolist()
    return np.array(source, np.uint64), np.array(target, np.uint64)


def near_links(bits: DataFrame, max_bits: int = 4, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints that connect all pairs at most ``max_bits`` apart.

    ``bits`` has one column of distinct fingerprints.  The trees' vantage points
    come from a sample of about 64 fingerprints per shard (a few hundredths of
    them, at most four million); every fingerprint is routed.
    """
    spark = bits.sparkSession
    ship_library(spark)
    n = bits.count()
    depth = min(MAX_DEPTH, max(0, int(n / shard_size).bit_length()))
    share = (SAMPLE_PER_SHARD << depth) / max(n, 1) if depth else 0
    chosen = bits.filter(F.pmod(F.xxhash64("bits"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.sort(np.array([r[0] for r in chosen.collect()], np.int64)).view(np.uint64)
    trees = spark.sparkContext.broadcast([Tree.fit(sample, part, max_bits // len(PARTS), depth, seed)
                                          for seed, part in enumerate(PARTS)])

    def route(batches):
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for number, tree in enumerate(trees.value):
                leaf, row, visits = tree.route(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((number << MAX_DEPTH) + leaf), pa.array(own[row].view(np.int64)), pa.array(visits)],
                    ["shard", "bits", "visits"])

    def compare(table):
        own = table.column("bits").to_numpy().view(np.uint64)
        a, b = shard_links(own, table.column("visits").to_numpy(), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = stage(bits.mapInArrow(route, "shard long, bits long, visits boolean"), "shards")
    return (spread_groups(routed, "shard", MOST_MEMBERS).groupBy("shard", "low", "high")
            .applyInArrow(compare, "a long, b long"))


def near_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and find the groups that chains of near fingerprints connect.

    Returns ``id``, ``bits`` and ``component``, the smallest id in the group (itself
    included).  Texts without words, null among them, share fingerprint zero and
    link like others.  Rows without an id take part in the links; a group made of
    them alone has a null component.
    """
    rows = stage(add_fingerprints(documents, id_col, text_col, words), "simhash")
    classes = stage(rows.groupBy("bits").agg(F.min("id").alias("first")), "simclasses")
    groups = connected_components(near_links(classes.select("bits"), max_bits))
    labelled = (classes.join(groups, classes["bits"] == groups["node"], "left")
                .select("bits", "first", F.coalesce("component", "bits").alias("label")))
    lowest = labelled.groupBy("label").agg(F.min("first").alias("component"))
    named = labelled.join(lowest, "label").select(F.col("bits").alias("_bits"), "component")
    return rows.join(named, rows["bits"] == named["_bits"]).drop("_bits")


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                     max_bits: int = 4) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Columns stay as they are.  Rows that share an id are one document and stay or
    go together; rows without an id stay.
    """
    groups = near_groups(documents, id_col, text_col, words, max_bits)
    copies = (groups.groupBy(F.col("id").alias("_copy")).agg(F.max(F.expr("id = component")).alias("_first"))
              .filter("not _first").select("_copy"))
    return documents.join(copies, documents[id_col].cast("long") == copies["_copy"], "left_anti")
