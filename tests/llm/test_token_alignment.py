"""Aligned tokens against the tokenizers' own output, compared byte by byte."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import queries, token_alignment


def spelled(texts):
    """Per text: (id, bytes) of both tokenizers' tokens, or none if they do not spell a blank and the text."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, printable), printable))
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    for text in texts:
        a = left.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
              else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text or "")]
        same = all(b"".join(t for _, t in side) == f" {text or ''}".encode() for side in (a, b))
        yield (a, b) if text and same else ([], [])


def restated(rows):
    """What the query returns, from a plain walk over every byte."""
    aligned, counts = [], Counter()
    for a, b in spelled(text for _, text in rows):
        owners = [[n for n, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*owners)))]
        counts.update(links)
        groups, parts, ends = [], ([], []), [set(), set()]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, token in tokens:
                at += len(token)
                ends[side].add(at)
        common = sorted(ends[0] & ends[1])
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(tokens[n][0]) for n in sorted(set(owner[low:high])))
                                   for tokens, owner in zip((a, b), owners)))
        aligned.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(key, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for (key, _), (n_a, n_b, groups, links) in zip(rows, aligned)]


# Made-up texts with odd white space, markers, signs outside the vocabularies, nulls and repeated rows.
ODD = ["Plain words, twice.", "Plain words, twice.", None, "", " ", "  ", "\n", " \n\n x\n", "a  b   c ", "tab\tand\r\nreturn \t x", "a\t  b",
       "<|endoftext|> and <s>x</s> <0x41> <unk>", "the sign ▁ is lost", "▁", "世界 \U0001f600 é ﬁ   　z \x85 y",
       "it's 12345 $$$ -----", "x" * 3000, "long " * 2000, "\x00 zero"]


def test_alignment_matches_plain_walk(spark, tmp_path):
    rows = [(n if n != 5 else None, text) for n, text in enumerate(ODD)]
    # The extra columns carry names that the operator uses itself.
    spark.createDataFrame([(*r, 1, "z") for r in rows], "doc_id long, text string, block int, id string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.token_overlaps(spark, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, restated(rows)))


def test_blocks_are_counted_together(spark, monkeypatch):
    rows = [(n, text) for n, text in enumerate(ODD)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(token_alignment, "_MOST_KNOWN", 1)
    aligned = token_alignment.stage(token_alignment.align_tokens(docs), "aligned").withColumn("block", F.col("id") % 7)
    found = token_alignment.count_links(aligned).select("id", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found)) == sorted((r[0], r[5], r[6]) for r in restated(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_without_tokens(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r) for r in queries.token_overlaps(spark, str(tmp_path)).collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]
