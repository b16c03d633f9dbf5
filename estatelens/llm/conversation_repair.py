"""Repair the structure of conversations with the fewest edits.

A sound conversation is an optional system message and then pairs of a user's and an assistant's
message.  Blank, repeated and cut-off messages are faults.  Each message may be kept (K), given
to the other speaker (R, cost 1) or deleted (D, cost 2, a must for blank and repeated ones), and
empty messages may be inserted (I, cost 5); a cut-off message that stays costs 5 more.

A conversation's roles and faults make a short signature.  Signatures that end alike share their
ends in one word graph, built from the last message backwards: every node knows, for each state
of the grammar, the cheapest way to the end and its first edit.  Signatures are sorted from
their ends, so each node is worked out once for all conversations and forgotten when the sort has
passed it.  Nodes whose costs differ by a constant only are the same to their predecessors; those
steps are looked up.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatelens.operators.ranking import with_position
from estatelens.session import ship_library, stage

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
SEGMENT = 1 << 16
_SPACE = " \t\n\x0b\x0c\r"
#: Grammar states: nothing yet, after the system message, after a user's, after an assistant's.
#: The state that the next speaker's message leads to, and where a message leads that keeps its role.
_NEXT = (2, 2, 3, 2)
_KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4, "d": (None,) * 4}


@lru_cache(maxsize=1 << 16)
def graph_node(mark: str, following: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Cost to the end and first edit for each grammar state, before a message marked ``mark``.

    ``following`` are the costs after that message.  Of equally cheap edits the first letter wins.
    """
    extra = TRUNCATED if mark.isupper() else 0
    ways = [[(DELETE + cost, "D")] for cost in following]
    for state, options in enumerate(ways):
        if mark != "d":
            options.append((REROLE + extra + following[_NEXT[state]], "R"))
        if kept := _KEPT[mark.lower()][state]:
            options.append((extra + following[kept], "K"))
    for state in (2, 3, 0, 1):  # an insertion leads to another state before the same message
        ways[state].append((INSERT + min(ways[_NEXT[state]])[0], "I"))
    best = [min(options) for options in ways]
    return tuple(cost for cost, _ in best), tuple(edit for _, edit in best)


class WordGraph:
    """The nodes on the path from the end of the latest signature to its start.

    Ask for signatures sorted from their ends: then the nodes that the next one shares are still there.
    A node's costs are those of ``nodes`` plus its entry in ``lifts``.
    """

    def __init__(self):
        self.path, self.lifts, self.nodes = "", [0], [((0, 2 * INSERT, INSERT, 0), ("", "I", "I", ""))]

    def cheapest(self, signature: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits."""
        turned = signature[::-1]
        shared = len(os.path.commonprefix([self.path, turned]))
        del self.lifts[shared + 1:], self.nodes[shared + 1:]
        for mark in turned[shared:]:
            costs = self.nodes[-1][0]
            self.lifts.append(self.lifts[-1] + min(costs))
            self.nodes.append(graph_node(mark, tuple(cost - min(costs) for cost in costs)))
        self.path, edits, state, at = turned, [], 0, len(turned)
        while edit := self.nodes[at][1][state]:
            edits.append(edit)
            if edit == "K":
                state = _KEPT[turned[at - 1].lower()][state]
            elif edit != "D":
                state = _NEXT[state]
            at -= edit != "I"
        return self.lifts[-1] + self.nodes[-1][0][0], "".join(edits)


def mark_faults(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """Order all messages and find each one's first fault.

    Returns ``conversation`` (a struct, so that null is a conversation like any other), ``turn``, ``role``, ``text``,
    the exact ``position`` by conversation and turn (nulls first; equal turns by role and text), ``fault`` (blank,
    duplicate, truncated or null) and ``mark``, the role's initial as the word graph reads it.
    A null role or text counts as one space.
    """
    clean = rows.select(F.struct(F.col(conversation).alias("id")).alias("conversation"), F.col(turn).alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role, "role"), (text, "text"))))
    ranked = with_position(clean, ["conversation", "turn", "role", "text"]).drop("n_rows")
    first = (ranked.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
             .select("position", F.lit(True).alias("first")))
    ending = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    return stage(ranked.join(first, "position", "left").withColumn("fault", fault).withColumn("mark", mark).drop("first"), "marked")


def plan_repairs(marked: DataFrame) -> DataFrame:
    """Faults, cheapest edits and their cost for every conversation of :func:`mark_faults`.

    Returns ``conversation``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``, the edits' letters in order.
    Signatures are joined from segments, so a task holds a letter or two per message of a long conversation.
    """
    ship_library(marked.sparkSession)
    letters = F.struct("position", "mark", F.coalesce(F.nullif(F.substring("role", 1, 1), F.lit("")), F.lit(" ")).alias("initial"))
    joined = lambda parts, field: F.array_join(F.transform(F.array_sort(parts), lambda x: x[field]), "")
    number = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    parts = (marked.groupBy("conversation", F.floor(F.col("position") / SEGMENT).alias("position"))
             .agg(F.collect_list(letters).alias("rows"), *map(number, ("blank", "duplicate", "truncated")))
             .withColumn("mark", joined("rows", "mark")).withColumn("initial", joined("rows", "initial")).drop("rows"))
    whole = stage(parts.groupBy("conversation")
             .agg(F.collect_list(F.struct("position", "mark", "initial")).alias("parts"),
                  *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
             .withColumn("signature", joined("parts", "mark")).withColumn("initials", joined("parts", "initial")).drop("parts"), "signatures")
    size = F.length("initials").cast("long")
    legal = sum((size - F.length(F.replace("initials", F.lit(pair)))) / 2 for pair in ("su", "ua", "au"))
    gaps = marked.groupBy("conversation").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = WordGraph()
        for batch in batches:
            costs, edits = zip(*map(graph.cheapest, batch.column(0).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(edits, pa.string())],
                                             names=["signature", "cost", "audit"])

    turned = F.reverse("signature")
    edits = (whole.select("signature").distinct().repartitionByRange(turned).sortWithinPartitions(turned)
             .mapInArrow(repair, "signature string, cost long, audit string"))
    return (whole.join(edits, "signature").join(gaps, "conversation")
            .select("conversation", "gaps", "blank", "duplicate", "truncated", (size - 1 - legal).cast("long").alias("illegal"), "cost", "audit"))


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of all conversations after their edits.

    ``marked`` and ``plans`` come from :func:`mark_faults` and :func:`plan_repairs`.  Returns ``conversation``, ``place``
    (from 0), ``edit`` (K, R or I), ``role`` and ``text``.  A conversation's messages come one after the other in one
    partition, where :func:`text_digests` can read them; they stream through, so a long one fills no memory.
    """
    ship_library(marked.sparkSession)
    steps = marked.select("conversation", "position", "role", "text", F.lit(None).cast("string").alias("audit")).unionByName(
        plans.select("conversation", F.lit(0).cast("long").alias("position"), "audit"), allowMissingColumns=True)
    schema = (StructType([marked.schema["conversation"]]).add("place", "long").add("edit", "string")
              .add("role", "string").add("text", "string"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, 0, 0
        for batch in batches:
            rows, out = [], []
            for row, (role, text, new_audit) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("role", "text", "audit")))):
                if new_audit is not None:  # a conversation's plan stands before its messages
                    audit, at, state, place = new_audit, 0, 0, 0
                    edits = ""
                else:
                    edits, at = audit[at], at + 1
                while audit[at:at + 1] == "I":
                    edits, at = edits + "I", at + 1
                for edit in edits.replace("D", ""):
                    if edit == "K":
                        state = _KEPT[role[0]][state]
                    else:
                        state = _NEXT[state]
                        role = "user" if state == 2 else "assistant"
                    rows.append(row)
                    out.append((place, edit, role, "" if edit == "I" else text))
                    place += 1
            columns = zip(*out) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conversation").take(pa.array(rows, pa.int64()))] +
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.string()))],
                names=["conversation", "place", "edit", "role", "text"])

    return (steps.repartition("conversation").sortWithinPartitions("conversation", "position")
            .select("conversation", "role", "text", "audit").mapInArrow(apply, schema))


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation of :func:`apply_repairs`: ``role:text`` of its messages, joined by line feeds."""
    schema = StructType([repaired.schema["conversation"]]).add("sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            owners, digests = [], []
            lines = zip(*(batch.column(c).to_pylist() for c in ("place", "role", "text")))
            for row, (place, role, text) in enumerate(lines):
                if not place and running:
                    owners.append(last if not row else batch.column("conversation").slice(row - 1, 1))
                    digests.append(running.hexdigest())
                running = running if place else hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if batch.num_rows:
                last = batch.column("conversation").slice(batch.num_rows - 1, 1)
            if owners:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(owners), pa.array(digests)], names=["conversation", "sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([last, pa.array([running.hexdigest()])], names=["conversation", "sha256"])

    return repaired.select("conversation", "place", "role", "text").mapInArrow(digest, schema)
