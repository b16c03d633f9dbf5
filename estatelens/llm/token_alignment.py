"""Align the tokens that two public tokenizers make of the same texts.

Both tokenizers see a blank and the text, so their tokens cover the same bytes.  Each
batch joins the two token lists with ``merge_asof``, keyed by document: the start of every
token finds the other side's covering token.  The union of both directions gives
all overlapping pairs (links); starts that coincide, and so the ends before them, cut a
document into groups of tokens that stand for the same characters.

How often two token ids are linked in the whole corpus tells which of them belong
together.  Links are added up per document and then per block of documents, so that no
row per link is ever shuffled.

A text that is null or empty, or that either tokenizer changes (the second one turns U+2581
into a blank), has no tokens.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from estatelens.llm.tokens import PATTERN
from estatelens.llm.words import slices
from estatelens.session import ship_library, stage

BYTE_LEVEL = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: A pair of ids is one number: the first one times this, plus the second one.
PAIR_BASE = 1 << 15
BLOCK_LINKS = 4 << 20
_MOST_KNOWN = 1 << 19
_SLICE_ROWS = 256
_BLANK = "▁"
#: White space and what follows it.  No token of either tokenizer reaches into the next run.
_RUN = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]|\x85")


class TokenRuns:
    """Token ids of both tokenizers for whole texts.

    Runs of characters seen before are looked up: ``_ids[side][_first[side][i]:_first[side][i + 1]]``
    are the tokens of run ``i``, and ``_lossy[i]`` says that they do not spell it.
    """

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        with open(os.path.join(folder, BYTE_LEVEL), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._byte_level = tiktoken.Encoding(BYTE_LEVEL, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self.spelled = [sorted(ranks, key=ranks.get),
                        [bytes([int(p[1:-1], 16)]) if self._pieces.is_byte(i) else p.replace(_BLANK, " ").encode()
                         for i, p in enumerate(pieces)]]
        if len(pieces) > PAIR_BASE or len(ranks) * PAIR_BASE >= 1 << 31:
            raise ValueError("pairs of these vocabularies do not fit 32 bits")
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in self.spelled]
        self._blank = self._pieces.piece_to_id(_BLANK)
        # Runs are independent only if no piece reaches over a run's end.
        self._by_run = not any(re.search(f"[^{_BLANK}]{_BLANK}|[ \n]", p) for p in pieces)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = [array("i"), array("i")]
        self._first = [array("q", [0]), array("q", [0])]
        self._lossy = array("b")

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs.  The piece tokenizer adds a blank of its own, so one is taken away before or after."""
        left = [self._byte_level.encode_ordinary(r) for r in runs]
        right = self._pieces.encode([r[1:] if r[0] == " " else r for r in runs], num_threads=1)
        right = [[self._blank] if r == " " else ids if r[0] == " " else ids[1:] for r, ids in zip(runs, right)]
        self._known.update(zip(runs, range(len(self._lossy), len(self._lossy) + len(runs))))
        for side, found in enumerate((left, right)):
            at = len(self._ids[side])
            for ids in found:
                at += len(ids)
                self._first[side].append(at)
            self._ids[side].extend(chain.from_iterable(found))
        spell = self.spelled[1].__getitem__
        if b"".join(map(spell, chain.from_iterable(right))) == "".join(runs).encode():
            self._lossy.extend([False] * len(runs))
        else:
            self._lossy.extend(b"".join(map(spell, ids)) != r.encode() for r, ids in zip(runs, right))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per tokenizer: the ids of all texts in a row, and how many each text has."""
        if len(self._known) > _MOST_KNOWN:
            self._forget()
        runs, ends = [], [0]
        for text in texts:
            if text:
                whole = not self._by_run or _OTHER_SPACE.search(text)
                runs.extend([f" {text}"] if whole else _RUN.findall(f" {text}"))
            ends.append(len(runs))
        at = np.fromiter(map(self._known.get, runs, repeat(-1)), np.int64, len(runs))
        new = np.flatnonzero(at < 0)
        if len(new):
            unseen = [runs[i] for i in new]
            self._learn(list(dict.fromkeys(unseen)))
            at[new] = [self._known[run] for run in unseen]
        lossy = np.concatenate([[0], np.cumsum(np.array(self._lossy, dtype=bool)[at])])[ends]
        good = np.repeat(lossy[1:] == lossy[:-1], np.diff(ends))
        out = []
        for ids, first in zip(self._ids, self._first):
            ids, first = np.frombuffer(ids, np.int32), np.frombuffer(first, np.int64)
            sizes = np.where(good, first[at + 1] - first[at], 0)
            upto = np.concatenate([[0], np.cumsum(sizes)])
            take = np.repeat(first[at] - upto[:-1], sizes) + np.arange(upto[-1])
            out.append((ids[take].astype(np.int64), np.diff(upto[ends])))
        return out


def overlap(starts: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two token lists over the same bytes, and which left tokens open a group.

    ``starts`` are byte positions that grow over the batch, ``docs`` the documents they belong to.
    Returns the token numbers of both ends of every link.
    """
    sides = [pd.DataFrame({"start": s, "doc": d, "token": np.arange(len(s), dtype=np.int32), "cover": s})
             for s, d in zip(starts, docs)]
    left, right = sides
    down = pd.merge_asof(left[["start", "doc"]], right, on="start", by="doc")
    up = pd.merge_asof(right[["start", "doc"]], left, on="start", by="doc")
    opens = (down["cover"] == down["start"]).to_numpy()
    inside = np.flatnonzero((up["cover"] != up["start"]).to_numpy())  # equal starts are links of the first direction
    return (np.concatenate([np.arange(len(left)), up["token"].to_numpy()[inside]]).astype(np.int32),
            np.concatenate([down["token"].to_numpy(), inside]).astype(np.int32), opens)


def spell_groups(ids: list[np.ndarray], groups: list[np.ndarray], names: np.ndarray) -> list[str]:
    """All tokens' decimal ids in the order of their groups, each with the sign that follows it.

    ``names`` holds every id with ``,``, ``|`` and ``;`` behind it.
    """
    a, b = groups
    last = [np.diff(g, append=-1) != 0 for g in groups]
    words = np.empty(len(a) + len(b), np.int64)
    words[np.arange(len(a)) + np.searchsorted(b, a, side="left")] = ids[0] * 3 + last[0]
    words[np.arange(len(b)) + np.searchsorted(a, b, side="right")] = ids[1] * 3 + 2 * last[1]
    return names[words].tolist()


def add_up(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and how often each occurs."""
    if times is None:
        return np.unique(keys, return_counts=True)
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, times, len(found)).astype(np.int64)


ALIGNED = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, pairs array<int>, times array<int>"


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """Tokens of every text under both tokenizers, and how they overlap.

    Returns one row per document: ``id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links, and the ``groups`` as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` holds the distinct pairs of linked
    ids and ``times`` their links; ``block`` names documents that were aligned together.
    Documents without tokens have zeros, an empty string and empty lists.

    ``folder`` holds the tokenizers' files; by default the environment variable TOKENIZER_DIR names it.
    Store the result before using it twice: a block belongs to one run of its task.
    """
    ship_library(docs.sparkSession)
    folder = folder or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = TokenRuns(folder)
        names = np.array([f"{i}{sign}" for i in range(max(map(len, runs.lengths))) for sign in ",|;"], dtype=object)
        block, room = TaskContext.get().partitionId() << 32, BLOCK_LINKS
        for part in (p.slice(i, _SLICE_ROWS) for batch in batches for p in slices(batch, "text") for i in range(0, p.num_rows, _SLICE_ROWS)):
            (a, n_a), (b, n_b) = runs.encode(part.column("text").to_pylist())
            n = len(n_a)
            docs_of = [np.repeat(np.arange(n), k) for k in (n_a, n_b)]
            starts = [np.cumsum(size[ids]) - size[ids] for size, ids in zip(runs.lengths, (a, b))]
            left, right, opens = overlap(starts, docs_of)
            keys, times = add_up(docs_of[0][left] << 32 | a[left] * PAIR_BASE + b[right])
            group = np.cumsum(opens)
            words = spell_groups([a, b], [group, group[np.searchsorted(starts[0], starts[1], side="right") - 1]], names)
            ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
            groups = ["".join(words[i:j])[:-1] for i, j in zip(ends, ends[1:])]
            first = pa.array(np.searchsorted(keys, np.arange(n + 1) << 32), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(docs_of[0][opens], minlength=n)),
                pa.array(np.bincount(docs_of[0][left], minlength=n)), pa.array(groups, pa.string()), pa.array(np.full(n, block)),
                pa.ListArray.from_arrays(first, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))],
                names=[column.split()[0] for column in ALIGNED.split(", ")])
            room -= len(left)
            if room <= 0:
                block, room = block + 1, BLOCK_LINKS

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(align, ALIGNED)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of every pair within a block; a block that spans batches has several rows for a pair."""
    for batch in batches:
        pairs, times = batch.column("pairs"), batch.column("times")
        rows = np.repeat(batch.column("block").to_numpy(), np.diff(pairs.offsets.to_numpy()))
        keys, links = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        for block in np.unique(rows):
            found, n = add_up(keys[rows == block], links[rows == block])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found), pa.array(n)],
                                             names=["block", "pair", "n"])


def count_links(aligned: DataFrame) -> DataFrame:
    """Say how common every document's links are in the whole corpus.

    ``aligned`` is a stored result of :func:`align_tokens`, with any further columns.  Replaces ``block``,
    ``pairs`` and ``times`` by ``count_sum``, the corpus-wide counts of the pairs of all links added up, and
    ``n_best``, the links whose pair is the most common one of its second id (ties included).
    """
    of_block = stage(aligned.select("block", "pairs", "times").mapInArrow(_block_pairs, "block long, pair int, n long"), "pairs")
    counts = of_block.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair") % PAIR_BASE)
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = counts.join(best, "b").select("pair", F.col("n").alias("count"), (F.col("n") == F.col("most")).alias("best"))
    wanted = of_block.select("block", "pair").distinct().join(known, "pair").select("block", "pair", "count", "best")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times")]
    schema = StructType(list(kept)).add("n_best", LongType()).add("count_sum", LongType())

    def total(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pair")
        pairs, times = (docs.column(c).combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(known.column("pair").to_numpy(), pairs.flatten().to_numpy())
        owner = np.repeat(np.arange(len(docs)), pairs.value_lengths().to_numpy())
        links = times.flatten().to_numpy().astype(np.int64)
        out = docs.select([f.name for f in kept])
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            sums = np.zeros(len(docs), np.int64)
            np.add.at(sums, owner, links * known.column(column).to_numpy()[at])
            out = out.append_column(name, pa.array(sums))
        return out

    return aligned.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(total, schema)
