"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hashes; a row belongs to the first
point clockwise of its key's hash.  No shard takes more than its capacity: what
overflows continues clockwise to the next shard with room.  So loads are even by
construction, and a change in the number of shards moves little more than
the rows that the new shard takes.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.runs import follow_runs
from estatelens.operators.ranking import with_position

POINTS_PER_SHARD = 128


def ring_points(shards: int, points: int = POINTS_PER_SHARD) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, clockwise; positions are signed 64-bit hashes."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{k}") - (1 << 63), shard)
                  for shard in range(shards) for k in range(points))


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Most rows each shard takes: its even share, or that times 1 + ``slack``."""
    if slack:
        return [-int(-rows * (1 + slack) // shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def place_groups(groups: list[tuple[int, int, int]], owners: list[int], room: list[int]) -> list[list[tuple[int, int]]]:
    """Deal groups of rows to shards: [(shard, rows), ...] for each entry (arc, rows of a group, groups).

    Larger groups choose first.  All groups of a size go to the owner of their arc while it has room for a whole
    one; those left walk on clockwise.  Only a group that fits nowhere is cut.
    """
    room, placed = list(room), [[] for _ in groups]
    order = sorted(range(len(groups)), key=lambda i: (-groups[i][1], groups[i][0]))

    def give(i: int, shard: int, rows: int) -> int:
        if rows:
            room[shard] -= rows
            placed[i].append((shard, rows))
        return rows

    for size, same in groupby(order, key=lambda i: groups[i][1]):
        left = {i: groups[i][1] * groups[i][2] for i in same}
        for i in left:
            owner = owners[groups[i][0]]
            left[i] -= give(i, owner, min(left[i], room[owner] // size * size))
        for whole in (size, 1):
            for i, rows in left.items():
                clockwise = dict.fromkeys(owners[groups[i][0]:] + owners) if rows else ()
                for shard in clockwise:
                    rows -= give(i, shard, min(rows, room[shard] // whole * whole))
                left[i] = rows
    return placed


def assign_shards(rows: DataFrame, key: str, tie: str, shards: int, slack: float = 0.0,
                  points: int = POINTS_PER_SHARD) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard) to every row.

    Rows with equal ``key`` share a shard, unless no shard has room for all of them; ``tie`` orders
    them.  Without ``slack``, shard sizes differ by at most one.  A null key is a key like any other.

    Only the number of groups per virtual node and group size reaches the driver; each row finds its
    place from its exact position on the ring, so one key may hold any share of the rows.
    """
    ring = ring_points(shards, points)
    edges = np.array([p for p, _ in ring], dtype=np.int64)

    @F.pandas_udf("int")
    def arc(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, place.to_numpy()).astype(np.int32))

    placed = rows.withColumn("_ring", F.xxhash64(key))
    alike = placed.groupBy("_ring").agg(F.count(F.lit(1)).alias("_alike"))
    ranked = with_position(placed.join(alike, "_ring").withColumn("_arc", arc("_ring")), ["_arc", "_alike", "_ring", key, tie])
    found = sorted((r["_arc"], r["_alike"], r["count"] // r["_alike"]) for r in ranked.groupBy("_arc", "_alike").count().collect())
    owners = [shard for _, shard in ring] + [ring[0][1]]  # the last arc wraps around to the first point
    total = sum(size * n for _, size, n in found)
    filled, runs = [0] * shards, []
    for parts in place_groups(found, owners, capacities(total, shards, slack)):
        for shard, n in parts:
            runs.append((n, shard, filled[shard]))
            filled[shard] += n
    return (follow_runs(ranked, runs, "shard", "slot").withColumn("shard", F.col("shard").cast("int"))
            .drop("_ring", "_arc", "_alike", "position", "n_rows"))
