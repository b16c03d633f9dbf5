"""Pack documents into as few token sequences as possible: linear grouping, then best fit.

Only the number of pieces of each length decides how sequences are composed, so the
plan is made from one small table of counts, whatever the size of the corpus:

1. Lengths above ``SMALL`` are sorted and cut into ``GROUPS`` groups of equal cardinality; each
   length counts as its group's largest.
2. Few sizes remain, and configurations of them are chosen one by one: the largest size left,
   completed by a knapsack to the fullest sequence, repeated as often as the counts allow.
3. Actual lengths replace the rounded ones, which frees some room.
4. The small pieces go, longest first, where they fit best.

Documents then take their places by their exact rank among pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.runs import follow_runs
from estatelens.llm.tokens import TokenEncoder
from estatelens.operators.ranking import with_position
from estatelens.session import ship_library, stage

CAPACITY = 1024
END_ID = 2
GROUPS = 256
SMALL = CAPACITY // 8

#: A run of equal sequences: how many, and the lengths in each.
Composition = tuple[int, tuple[int, ...]]


def group_lengths(counts: dict[int, int], groups: int) -> list[list[int]]:
    """Lengths in descending order, cut into groups that hold about equally many pieces."""
    total, seen, out = sum(counts.values()), 0, []
    for length in sorted(counts, reverse=True):
        number = seen * groups // total
        if not out or number != last:
            out.append([])
            last = number
        out[-1].append(length)
        seen += counts[length]
    return out


def fullest(sizes: list[int], left: dict[int, int], room: int) -> list[int]:
    """Sizes with the largest sum that fits in ``room``, using each at most as often as it is left."""
    reach, steps = 1, []
    for size in sizes:
        for _ in range(min(left[size], room // size)):
            steps.append((reach, size))
            reach = (reach | reach << size) & ((1 << (room + 1)) - 1)
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for earlier, size in reversed(steps):
        if not earlier >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def compose(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS,
            small: int = SMALL) -> list[Composition]:
    """Compose sequences of at most ``capacity`` from ``counts`` pieces of each length."""
    large = {length: n for length, n in counts.items() if n and length > small}
    rounded = {max(g): {length: large[length] for length in g} for g in group_lengths(large, groups)} if large else {}
    left = {size: sum(g.values()) for size, g in rounded.items()}
    bins: dict[int, list[Composition]] = defaultdict(list)  # by room left
    while left:
        first = max(left)
        left[first] -= 1
        chosen = [first, *fullest(sorted(left, reverse=True), left, capacity - first)]
        left[first] += 1
        times = min(left[size] // chosen.count(size) for size in chosen)
        for size in chosen:
            left[size] -= times
        left = {size: n for size, n in left.items() if n}
        while times:  # actual lengths, as many equal sequences at a time as they allow
            lengths, need = [], {}
            for size in chosen:
                own = rounded[size]
                length = next(x for x, n in own.items() if n > need.get(x, 0))
                need[length] = need.get(length, 0) + 1
                lengths.append(length)
            owner = {length: size for size, length in zip(chosen, lengths)}
            run = min(times, *(rounded[owner[x]][x] // k for x, k in need.items()))
            for x, k in need.items():
                rounded[owner[x]][x] -= run * k
            bins[capacity - sum(lengths)].append((run, tuple(lengths)))
            times -= run
    for length in sorted((x for x in counts if x <= small and counts[x]), reverse=True):
        n = counts[length]
        while n:
            room = min((r for r in bins if r >= length and bins[r]), default=None)
            if room is None:
                each = min(n, capacity // length)
                bins[capacity - each * length].append((n // each, (length,) * each))
                n -= n // each * each
                continue
            have, lengths = bins[room].pop()
            each = min(room // length, n)
            run = min(have, n // each)
            if have > run:
                bins[room].append((have - run, lengths))
            bins[room - each * length].append((run, lengths + (length,) * each))
            n -= run * each
    return [part for parts in bins.values() for part in parts]


def token_pieces(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                 tokenizer_dir: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Token ids of every text plus an end id, cut into pieces of at most ``capacity``.

    Returns ``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, with ``keep_ids``, ``ids`` (little-endian
    unsigned 32-bit).  Only longer texts are cut; their first piece takes the odd
    length.  A null text is an empty one: a single end id.
    """
    ship_library(documents.sparkSession)
    end = END_ID.to_bytes(4, "little")

    def run(batches):
        encoder = TokenEncoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * a:4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(own), *([own] if keep_ids else [])))
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    schema = "id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return (documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, schema))


def place_pieces(pieces: DataFrame, order: list[str], length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to pieces of at most ``capacity`` tokens.

    ``order`` tells pieces of one length apart; equal pieces may trade places.
    """
    ranked = with_position(pieces, [length_col, *order])
    counts = dict(ranked.groupBy(length_col).count().collect())  # at most ``capacity`` rows
    runs, sequence = defaultdict(list), 0
    for times, lengths in compose(counts, capacity):
        offset = 0
        for length in lengths:
            runs[length].append((times, offset, sequence))
            offset += length
        sequence += times
    plan = [run for length in sorted(runs) for run in runs[length]]
    return follow_runs(ranked, plan, "offset", "sequence_id").drop("position", "n_rows")


def pack_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Packed training sequences: every piece with its token ids, ``sequence_id`` and ``offset``.

    Repeated documents are packed as often as they occur.
    """
    pieces = stage(token_pieces(documents, id_col, text_col, capacity, tokenizer_dir)
                   .withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = place_pieces(pieces.select("row", "length"), ["row"], capacity=capacity)
    return pieces.join(placed.drop("length"), "row").drop("row")
