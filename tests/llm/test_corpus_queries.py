"""Corpus jobs against plain restatements, on the small tables and on rows with odd values."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from estatelens.llm import queries

SPACES = " \t\n\v\f\r"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made-up documents with nulls, blanks, ties, repeats, other scripts and other white space.
ODD = [
    (0, None, None, None), (1, "", "en", "a"), (2, "   \n\t ", "en", None), (3, "a", None, "a"), (4, "12345 678", "en", "b"),
    (5, "Same long line of text here\nother", "en", "a"), (6, "same long line of text here  \nX\n", "en", "a"),
    (7, "\tSAME LONG LINE OF TEXT HERE\nSame long line of text here", "en", "b"), (8, "É é ÉÉÉÉ éééé straße", "fr", "ab"),
    (9, "one two three four", "en", "a"), (10, "one two three four", "en", "a"), (11, "日本語のテキスト です", "ja", "é"),
    (12, "word " * 3000, "en", "b"), (13, "x y z  w \u0085 tab\there", "en", "Z"), (14, "\r\n".join(["line"] * 50), "en", "a"),
    (15, "one two three four five six seven", "en", "a"), (16, "don't stop  now   ok ", "en", "a"), (17, "q" * 5000, "en", "b"),
    (18, "a<|endoftext|>b  <|endoftext|>\n<|endoftext|", "en", "a"),
]


@pytest.fixture(scope="module", params=["small", "odd"])
def table(request, spark, root, tmp_path_factory):
    if request.param == "small":
        return root, {r["doc_id"]: r for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = spark.createDataFrame(ODD, "doc_id long, text string, lang string, source string").repartition(3)
    rows.write.parquet(f"{folder}/documents.parquet")
    return folder, {r["doc_id"]: r for r in rows.collect()}


def words(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if c in SPACES:
            out += [word] if word else []
            word = ""
        else:
            word += c
    return out


def groups(nodes, linked):
    """Smallest reachable node of each node, by search."""
    label = {}
    for start in sorted(nodes):
        if start not in label:
            front, label[start] = [start], start
            while front:
                for other in linked[front.pop()]:
                    if other not in label:
                        label[other] = start
                        front.append(other)
    return label


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


def test_repeated_lines(spark, table):
    folder, docs = table
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(ASCII_LOWER)
    for d, r in docs.items():
        for line in (r["text"] or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(d)
    got = by_id(queries.repeated_lines(spark, folder))
    assert set(got) == set(docs)
    for d, r in docs.items():
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == d]
        want = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert (got[d]["n_lines"], got[d]["n_dropped"], got[d]["kept_sha256"]) == want


def test_near_duplicate_documents(spark, table):
    folder, docs = table
    prints = {}
    for d, r in docs.items():
        w = [x.translate(ASCII_LOWER) for x in words(r["text"])]
        runs = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in runs]
        prints[d] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    linked = {d: [e for e in docs if (prints[d] ^ prints[e]).bit_count() <= 4] for d in docs}
    want = groups(docs, linked)
    got = by_id(queries.near_duplicate_documents(spark, folder))
    assert {d: (r["fingerprint"], r["component_id"]) for d, r in got.items()} == {
        d: (f"{prints[d]:016x}", want[d]) for d in docs}


def test_language_model_scores(spark, table):
    folder, docs = table
    tokens = {d: [x.translate(ASCII_LOWER) for x in words(r["text"])] + [None] for d, r in docs.items()}
    held = {d for d in docs if zlib.crc32(str(d).encode()) % 7 == 2}
    counts = Counter(t for d, w in tokens.items() if d not in held for t in w)
    total, size = sum(counts.values()), len(counts)
    got = by_id(queries.language_model_scores(spark, folder))
    better = 0.0
    for d, w in tokens.items():
        r = got[d]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            d in held, len(w), sum(t in counts for t in w), total)
        base = sum(np.log10((counts[t] + 1) / (total + size + 1)) for t in w)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        better += (r["score"] - base) * (d in held)
    assert len(docs) < 100 or better > 0


def test_document_fingerprints(spark, table):
    folder, docs = table
    order = sorted(docs)
    got = by_id(queries.document_fingerprints(spark, folder))

    def runs(text):
        w = [x.translate(ASCII_LOWER) for x in words(text)]
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}

    errors = []
    for d, following in zip(order, order[1:] + order[:1]):
        text, other = docs[d]["text"] or "", docs[following]["text"] or ""
        part = len(text) // 4
        edited = text[:len(text) - part] + other[:part]
        r = got[d]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = runs(text), runs(edited)
        errors.append(r["near_edited"] - len(a & b) / len(a | b))
        a, b = runs(text), runs(other)
        assert r["near_next"] == pytest.approx(len(a & b) / len(a | b), abs=0.3)
        assert (r["fingerprint"] == r["edited_fingerprint"]) or text != edited
        assert len(r["fingerprint"]) == 256
    assert abs(np.mean(errors)) < 0.03 or len(docs) < 100
    assert np.std(errors) < 0.1


def test_document_shards(spark, table):
    folder, docs = table
    got = by_id(queries.document_shards(spark, folder))
    assert set(got) == set(docs)
    slots = defaultdict(list)
    for d, r in got.items():
        text = (docs[d]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_languages(spark, table):
    folder, docs = table
    got = by_id(queries.document_languages(spark, folder))
    learned = {r["lang"] for d, r in docs.items() if r["lang"] and zlib.crc32(str(d).encode()) % 4 != 2}
    right = []
    for d, r in docs.items():
        held = zlib.crc32(str(d).encode()) % 4 == 2
        assert got[d]["held_out"] == held and 0 <= got[d]["score"] <= 1
        if any(c.isalpha() for c in r["text"] or ""):
            assert got[d]["lang_pred"] in learned
            right += [got[d]["lang_pred"] == r["lang"]] * held
        else:
            assert (got[d]["lang_pred"], got[d]["score"]) == ("und", 0)
    assert len(docs) < 100 or np.mean(right) > 0.97


def test_mixed_sources(spark, table):
    folder, docs = table
    got = by_id(queries.mixed_sources(spark, folder))
    sizes = {d: len(words(r["text"])) for d, r in docs.items()}
    names = sorted({r["source"] for r in docs.values()}, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    whole = {s: sum(sizes[d] for d, r in docs.items() if r["source"] == s) for s in names}
    target, free, budget = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = budget / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > 2 * whole[s]}
        for s in over or free:
            target[s] = 2.0 * whole[s] if over else unit * weight[s]
            budget -= target[s]
        free -= over or free
    taken = Counter()
    for d, r in got.items():
        s = docs[d]["source"]
        assert (r["size"], r["source_size"]) == (sizes[d], whole[s])
        assert r["target"] == pytest.approx(target[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    if len(docs) > 100:
        assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    again = by_id(queries.mixed_sources(spark, folder))
    assert {d: r["taken"] for d, r in again.items()} == {d: r["taken"] for d, r in got.items()}


def test_packed_documents(spark, table):
    from tokenizers import Tokenizer
    folder, docs = table
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(docs)
    total = 0
    for d, r in docs.items():
        ids = coder.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        total += len(ids)
        own, at = sorted(pieces[d], key=lambda p: p["piece"]), 0
        for k, p in enumerate(own):
            assert (p["piece"], p["start"]) == (k, at)
            assert p["ids_crc32"] == zlib.crc32(np.array(ids[at:at + p["length"]], "<u4").tobytes())
            at += p["length"]
        assert at == len(ids)
        assert all(p["length"] == 1024 for p in own[1:]) and (len(ids) > 1024 or len(own) == 1)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(docs) < 100 or len(sequences) <= 1.01 * total / 1024 + 1


def test_near_duplicate_vectors(spark, root, tmp_path):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(os.path.join(root, "embeddings.parquet")).collect()]
    base = list(rows[0][1])
    # Made-up odd vectors: copies, scaled and turned ones, zeros, nulls, non-finite values and other lengths.
    rows += [(1000, None), (1001, [0.0] * 64), (1002, base[:63] + [None]), (1003, base[:63] + [float("nan")]),
             (1004, base), (1005, [3 * x for x in base]), (1006, [-x for x in base]), (1007, []), (1008, [1.0, 2.0]),
             (1009, [2.0, 4.1]), (1010, [1e-30] * 64), (1011, [1e30] * 64), (1012, base[:63] + [float("inf")])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = {}
    for d, v in rows:
        v = np.array([np.nan if x is None else np.float32(x) for x in v or []], np.float64)
        if len(v) and np.isfinite(v).all() and v.any():
            unit[d] = v / np.linalg.norm(v)
    linked = {d: [e for e in unit if e != d and d in unit and len(unit[d]) == len(unit[e]) and unit[d] @ unit[e] >= 0.9]
              for d, _ in rows}
    want = groups(linked, linked)
    got = by_id(queries.near_duplicate_vectors(spark, str(tmp_path)), "vec_id")
    assert {d: (r["n_links"], r["component_id"], r["kept"]) for d, r in got.items()} == {
        d: (len(linked[d]), want[d], want[d] == d) for d in linked}
