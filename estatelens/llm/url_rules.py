"""Allow or block URLs by many wildcard rules at once, with a bit-parallel automaton.

A rule such as ``example.com/docs/`` fits all URLs of that host and its subdomains whose path
starts with ``/docs/``.  Rules may hold wildcards: ``*`` stands for any characters but a slash,
``**`` for any characters, ``?`` for one character but a slash.

All rules are compiled into one Shift-And automaton.  Every place in a rule is a bit, packed
into as many 64-bit words as it takes; reading one byte of a URL moves all bits of all
rules with a shift and two masks.  A batch of URLs is read side by side, byte by
byte, and a URL is done as soon as nothing more can change for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.words import text_buffer
from estatelens.session import ship_library

#: (verdict, rule): domains and language sections to leave out or to take in.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CHECK_EVERY = 8
_STATE_BYTES = 32 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def tokenize_rule(rule: str) -> list[tuple[str, bytes]]:
    """A rule as literal bytes and wildcards; whatever follows its end is free."""
    out, at = [], 0
    while at < len(rule):
        if rule[at] == "*":
            deep = rule[at:at + 2] == "**"
            out.append(("**" if deep else "*", b""))
            at += 1 + deep
        else:
            out += [("?", b"")] if rule[at] == "?" else [("byte", bytes([b])) for b in rule[at].encode()]
            at += 1
    return out + [("**", b"")]


@dataclass
class Automaton:
    """Masks of all rules, one row per byte value.

    ``step`` has the bits that a byte may enter from the place before, ``stay`` those that it may keep.
    ``start`` and ``end`` are the first and the last places; no byte leaves a last one.
    ``rule_of`` gives the rule of each bit.
    """

    step: np.ndarray
    stay: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rule_of: np.ndarray


def compile_rules(rules: list[str]) -> Automaton:
    """Build the automaton; of several rules that fit, the one listed first has the lowest bit.

    Every rule is laid down twice: for its own host and, after any characters and a dot, for the subdomains.
    """
    # Per bit: bytes that enter it, bytes that keep it, first, last.  The lowest bit is never set.
    places, rule_of = [[np.zeros(256, bool), np.zeros(256, bool), False, False]], [-1]
    no_slash = np.ones(256, bool)
    no_slash[ord("/")] = False
    one_character = no_slash.copy()
    one_character[0x80:0xC0] = False
    for number, rule in enumerate(rules):
        for tokens in (tokenize_rule(rule), tokenize_rule("*." + rule)):
            places.append([np.zeros(256, bool), np.zeros(256, bool), True, False])
            for kind, byte in tokens:
                if kind in ("*", "**"):
                    places[-1][1] = places[-1][1] | (no_slash if kind == "*" else True)
                    continue
                enter, keep = np.zeros(256, bool), np.zeros(256, bool)
                if kind == "?":  # the first byte of a character enters, its other bytes keep the place
                    enter, keep[0x80:0xC0] = one_character, True
                else:
                    enter[byte[0]] = True
                places.append([enter, keep, False, False])
            places[-1][3] = True
            rule_of += [number] * (len(places) - len(rule_of))
    bits = -(-len(places) // 64) * 64

    def pack(column: list) -> np.ndarray:
        table = np.zeros((bits,) + np.shape(column[0]), bool)
        table[:len(column)] = column
        return np.ascontiguousarray(np.packbits(table.T, axis=-1, bitorder="little")).view("<u8")

    enter, keep, first, last = map(list, zip(*places))
    return Automaton(pack(enter), pack(keep), pack(first), pack(last), np.array(rule_of))


def first_fitting(data: np.ndarray, offsets: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Number of the first rule that fits each text, or -1.  Texts are ``data[offsets[i]:offsets[i + 1]]``."""
    sizes = np.diff(offsets)
    live = np.argsort(-sizes, kind="stable")
    out = np.tile(automaton.start, (len(sizes), 1))
    state, at = out[live], 0
    while len(live):
        running = int(np.searchsorted(-sizes[live], -at, side="left"))  # texts with more than ``at`` bytes
        if running < len(live) or at % _CHECK_EVERY == 0:
            out[live] = state
            moving = (state[:running] & ~automaton.end).any(axis=1)
            live, state = live[:running][moving], state[:running][moving]
            if not len(live):
                break
        byte = data[offsets[live] + at]
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
        state = moved & automaton.step[byte] | state & automaton.stay[byte]
        at += 1
    hits = out & automaton.end
    word = (hits != 0).argmax(axis=1)
    hit = hits[np.arange(len(hits)), word]
    bit = np.bitwise_count((hit & (~hit + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    return np.where(hit != 0, automaton.rule_of[np.minimum(word * 64 + bit, len(automaton.rule_of) - 1)], -1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_column: str = "page_id", url: str = "url",
               default: str = DEFAULT) -> DataFrame:
    """Judge every URL by the longest rule that fits it (of equally long ones, the first listed).

    ``rules`` holds (verdict, rule).  Returns ``id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (then ``default``).  A URL that is null or has no ``://`` has an empty host and path.
    """
    ship_library(pages.sparkSession)
    ordered = sorted(rules, key=lambda r: -len(r[1]))
    automaton = compile_rules([rule for _, rule in ordered])
    names = pa.array([rule for _, rule in ordered], pa.string())
    verdicts = pa.array([verdict for verdict, _ in ordered], pa.string())
    rows = max(1, _STATE_BYTES // (8 * len(automaton.start)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            data, offsets = text_buffer(part.column("_place"))
            found = first_fitting(data, offsets, automaton)
            which = pa.array(found, mask=found < 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("host"), part.column("path"), names.take(which),
                 verdicts.take(which).fill_null(default)], names=["id", "host", "path", "rule", "verdict"])

    chosen = pages.select(F.col(id_column).alias("id"), F.coalesce(F.col(url), F.lit("")).alias("_url"))
    host, path = url_parts(F.col("_url"))
    kind = chosen.schema["id"].dataType.simpleString()
    return (chosen.select("id", host.alias("host"), path.alias("path")).withColumn("_place", F.concat("host", "path"))
            .mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string"))
