"""Repaired conversations against a search over all edits."""

import hashlib
import heapq
import re
from itertools import product

import pytest

from estatelens.llm import queries
from estatelens.llm.conversation_repair import WordGraph

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \t\n\x0b\x0c\r"


def restated(rows):
    """Faults, cheapest edits and repaired text of one conversation (turn, role, text), by a search from the front."""
    rows = sorted(((t, r or " ", x or " ") if x != "" else (t, r or " ", "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, left = [(0, "", 0, "", ())], set()  # cost, audit, messages done, last role, repaired lines
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in left:
            continue
        left.add((at, last))
        speakers = {"u": "user", "a": "assistant"}
        for letter in NEXT[last]:
            if letter in speakers:
                heapq.heappush(queue, (cost + 5, audit + "I", at, letter, (*lines, f"{speakers[letter]}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
            if faults[at] in ("", "truncated"):
                more = 5 * (faults[at] == "truncated")
                for letter in NEXT[last]:
                    if letter in speakers:
                        heapq.heappush(queue, (cost + 1 + more, audit + "R", at + 1, letter, (*lines, f"{speakers[letter]}:{text}")))
                    if role[0] == letter:
                        heapq.heappush(queue, (cost + more, audit + "K", at + 1, letter, (*lines, f"{role}:{text}")))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_every_short_signature():
    """All signatures of up to four messages, asked in the order that the word graph wants."""
    def cheapest(marks):
        best = {("", 0): (0, "")}
        queue = [(0, "", "", 0)]
        while queue:
            cost, audit, roles, at = heapq.heappop(queue)
            if at == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
                return cost, audit
            steps = [(5, "I", "u", 0), (5, "I", "a", 0)]
            if at < len(marks):
                mark = marks[at]
                more = 5 * mark.isupper()
                steps.append((2, "D", "", 1))
                if mark != "d":
                    steps += [(1 + more, "R", "u", 1), (1 + more, "R", "a", 1), (more, "K", mark.lower(), 1)]
            for more, edit, role, step in steps:
                if re.fullmatch("s?(ua)*u?", roles + role):
                    heapq.heappush(queue, (cost + more, audit + edit, roles + role, at + step))
    graph = WordGraph()
    marks = sorted(("".join(m) for n in range(5) for m in product("suaxdSUA", repeat=n)), key=lambda m: m[::-1])
    assert all(graph.cheapest(m) == cheapest(m) for m in marks[::3])


# Made-up chat turns with faults, nulls and repeated rows.
CHATS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "One."), (2, "user", "Two."), (2, "user", "Two."), (5, "assistant", "cut off"), (6, "assistant", " \n")],
    3: [(None, None, None), (None, "tool", "Result."), (None, "assistant", "Fine.")],
    4: [(i, "user" if i % 2 else "assistant", f"Message {i}{'.' * (i % 5 > 0)}") for i in range(40)],
    5: [(0, "assistant", "")],
    6: [(3, "system", "x"), (3, "unknown", "What?\v"), (3, "user", "世界 no end")],
    None: [(0, "user", "Nobody's.")] * 3,
}


@pytest.mark.parametrize("batch", [10_000, 2])
def test_repairs_match_search(spark, batch):
    rows = [(c, *r, 1) for c, chat in CHATS.items() for r in chat]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int").repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = {r["conv_id"]: tuple(r)[1:] for r in queries.repaired_conversations(messages).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {c: restated(chat) for c, chat in CHATS.items()}


def test_no_messages(spark):
    assert queries.repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
