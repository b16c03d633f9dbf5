"""Near-duplicate embeddings by cosine, sifted with rotated binary codes.

Every vector is scaled to length one, padded, turned by a random rotation and
stored as the signs of its coordinates with one correction factor, the inner
product of the vector and its code.  Dividing a code's inner product with another
vector by that factor gives an unbiased estimate of the cosine, with a
confidence bound that shrinks with the code's length.  Only pairs whose upper
bound reaches the threshold are recomputed in double precision.

Vectors meet in buckets: signs against random planes form an address in each of
several bands, enough of them that two vectors exactly at the threshold share a
bucket with probability ``recall`` (closer ones nearly always).  The address
length follows the number of vectors, so buckets keep their size.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components, spread_groups
from estatelens.session import ship_library, stage

BUCKET_SIZE = 512
MOST_MEMBERS = 4096
STRETCH = 4
DEVIATIONS = 4.0
SEED = 17


@lru_cache(maxsize=16)
def rotation(dimensions: int) -> np.ndarray:
    """Rotation that spreads a vector over ``STRETCH`` times as many coordinates; columns are orthonormal."""
    rng = np.random.default_rng(SEED + dimensions)
    return np.linalg.qr(rng.standard_normal((STRETCH * dimensions, dimensions)))[0]


@lru_cache(maxsize=16)
def planes(dimensions: int, bands: int, width: int) -> np.ndarray:
    return np.random.default_rng(SEED * dimensions).standard_normal((dimensions, bands * width))


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes (packed bits) and correction factors of unit vectors."""
    turned = units @ rotation(units.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased cosine estimates of every code with every unit vector, and each code's error bound."""
    turned = (units @ rotation(units.shape[1]).T).astype(np.float32)
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    cosines = (signs / (factors * math.sqrt(size))[:, None].astype(np.float32)) @ turned.T
    return cosines, DEVIATIONS * np.sqrt((1 - factors**2).clip(0) / factors**2 / (size - 1))


def _scale(raw: np.ndarray) -> np.ndarray:
    """Rows at length one, in double precision; very large and very small components do not overflow."""
    raw = raw / np.abs(raw).max(1, keepdims=True).astype(np.float64)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _matrices(column: pa.Array):
    """Row numbers and unit vectors of the usable vectors, one matrix per vector length."""
    by_length: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for i, value in enumerate(column):
        if value.is_valid and not value.values.null_count and len(value.values):
            v = value.values.to_numpy(zero_copy_only=False)
            rows, found = by_length.setdefault(len(v), ([], []))
            rows.append(i)
            found.append(v)
    for rows, found in by_length.values():
        raw = np.stack(found).astype(np.float64) + 0.0
        with np.errstate(all="ignore"):
            top = np.abs(raw).max(1)
        ok = np.isfinite(top) & (top > 0)
        yield np.array(rows)[ok], raw[ok], _scale(raw[ok])


def _keys(batches):
    """Add a hash of each usable vector; equal vectors share it, unusable ones have none."""
    for batch in batches:
        keys: list[bytes | None] = [None] * batch.num_rows
        for rows, raw, _ in _matrices(batch.column(1)):
            for i, v in zip(rows.tolist(), raw):
                keys[i] = xxhash.xxh3_128_digest(v.tobytes())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["id", "vector", "key"])


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.9, recall: float = 0.9995) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and name their groups.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked directly),
    ``component`` (smallest id that links reach, itself included).  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing,
    and neither do vectors of different lengths.  Equal vectors are compared once
    and counted as often as they occur.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    kind = dict(vectors.dtypes)[vector_col]
    rows = stage(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                 .mapInArrow(_keys, f"id long, vector {kind}, key binary"), "vectors")
    classes = stage(rows.filter("key is not null").groupBy("key")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
                         F.first("vector").alias("vector")), "vectorclasses")
    stored = np.float32 if kind == "array<float>" else np.float64
    width = max(1, min(24, round(math.log2(max(2, classes.count() / BUCKET_SIZE)))))
    agree = 1 - math.acos(threshold) / math.pi
    bands = math.ceil(math.log(1 - recall) / math.log(1 - agree**width))

    def place(batches):
        weights = 1 << np.arange(width)
        for batch in batches:
            for found, raw, units in _matrices(batch.column(2)):
                codes, factors = encode(units)
                signs = (units @ planes(units.shape[1], bands, width) > 0).reshape(len(units), bands, width)
                address = (signs @ weights).astype(np.int32)
                own = batch.take(pa.array(found))
                packed = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (codes, address, raw.astype(stored))]
                for band in range(bands):
                    bucket = (np.int64(units.shape[1]) << 40) + (np.int64(band) << 24) + address[:, band]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.astype(np.int64)), own.column(0), own.column(1), *packed, pa.array(factors)],
                        ["bucket", "key", "copies", "code", "address", "vector", "factor"])

    def compare(table):
        matrix = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(table), -1)
        units, codes, address = _scale(matrix("vector", stored)), matrix("code", np.uint8), matrix("address", np.int32)
        factors, copies = table.column("factor").to_numpy(), table.column("copies").to_numpy()
        block, band = table.column("block").to_numpy(), (table.column("bucket")[0].as_py() >> 24) & 0xFFFF
        across = table.column("low")[0].as_py() != table.column("high")[0].as_py()
        links, left, right = np.zeros(len(units), np.int64), [], []
        for at in range(0, len(units), 256):
            part = slice(at, at + 256)
            cosines, error = estimate(codes[part], factors[part], units[at:])
            i, j = np.nonzero(cosines + error[:, None] >= threshold)
            i, j = i[j > i] + at, j[j > i] + at
            if across:
                i, j = i[block[i] != block[j]], j[block[i] != block[j]]
            near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
            i, j = i[near], j[near]
            if band:  # a pair counts in the first band in which it meets
                new = ~(address[i, :band] == address[j, :band]).any(1)
                i, j = i[new], j[new]
            left.append(i)
            right.append(j)
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
        i, j, root = np.concatenate(left), np.concatenate(right), np.arange(len(units))
        while len(i) and (root[i] != root[j]).any():
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        some = np.flatnonzero(links)
        return pa.table({"key": table.column("key").take(pa.array(some)), "links": pa.array(links[some]),
                         "root": table.column("key").take(pa.array(root[some]))})

    placed = classes.select("key", "copies", "vector").mapInArrow(
        place, "bucket long, key binary, copies long, code binary, address binary, vector binary, factor double")
    found = stage(spread_groups(stage(placed, "buckets"), "bucket", MOST_MEMBERS).groupBy("bucket", "low", "high")
                  .applyInArrow(compare, "key binary, links long, root binary"), "vectorlinks")
    groups = connected_components(found.select("key", "root"))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    labelled = (classes.select("key", "first", "copies").join(groups, F.col("key") == F.col("node"), "left")
                .join(counts, "key", "left").withColumn("label", F.coalesce("component", "key")))
    lowest = labelled.groupBy("label").agg(F.min("first").alias("lowest"))
    named = labelled.join(lowest, "label").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "lowest")
    return (rows.select("id", "key").join(named, "key", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("lowest", "id").alias("component")))
