"""The secret scan on made-up findings: keys in assignments against strings that only look like keys."""

import hashlib
import random

import regex
from pyspark.sql import functions as F

from estatelens.llm import queries, secret_scan


def _findings(first, last):
    rows = []
    for i in range(first, last):
        key = hashlib.sha256(str(i).encode()).hexdigest()
        rows += [(f'some words token = "{key[:40]}" more', "src1", True), (f"set the password: {key[5:37]} now", "src2", True),
                 (f"see commit {key[:40]} for more", "src1", False), ('token = "your_api_key_here"', "src3", False),
                 (f"the internationalization{'s' * (i % 5)} of words", None, False)]
    return rows


def test_forest_tells_held_out_findings_apart(spark):
    schema = "text string, source string, is_secret boolean"
    words = spark.createDataFrame([("internationalization of words " * 3,)] * 5, "text string")
    grams = secret_scan.dictionary(words)
    model = secret_scan.fit_filter(spark.createDataFrame(_findings(0, 60), schema), grams)
    rows = _findings(100, 140) + [(None, None, False), ("", "a", False), ("short words only", "a", False)]
    held = (spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, " + schema)
            .withColumn("found", F.lit("a column of the same name")))
    found = secret_scan.scan_secrets(held, model, grams).collect()
    assert {r["doc_id"] for r in found} == {i for i, r in enumerate(rows) if r[2]}
    assert all(r["number"] == 1 and r["size"] in (32, 40) for r in found)


def test_candidates_leave_the_name_of_a_key_outside(spark):
    # Made-up keys: an assignment without blanks, padding at the end, and two keys in one text.
    rows = spark.createDataFrame([(1, "x api_key=abcdefgh12345678== end", "S1"), (2, "a0a0a0a0a0a0a0a0a0, then b1b1b1b1b1b1b1b1", None)],
                                 "doc_id long, text string, source string")
    found = secret_scan.candidates(rows, keep=["doc_id"]).orderBy("doc_id", "number").collect()
    assert [(r["doc_id"], r["number"], r["found"], r["path"], r["word_before"], r["word_after"]) for r in found] == [
        (1, 1, "abcdefgh12345678==", "s#", "api_key", "end"), (2, 1, "a0a0a0a0a0a0a0a0a0", "", "", "then"),
        (2, 2, "b1b1b1b1b1b1b1b1", "", "then", "")]


def test_short_passwords_with_signs_are_found(spark):
    # Made-up passwords of usual length, some with signs and blanks, against placeholders.
    rows = spark.createDataFrame([(1, 'password = "Tr0ub4dor&3" end'), (2, "db_pwd: aB3$x.9!k, then"), (3, '{"secret": "it\'s 4 me"}'),
                                  (4, "the word: short")], "doc_id long, text string").withColumn("source", F.lit("s"))
    found = secret_scan.candidates(rows, keep=["doc_id"]).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["found"], r["word_before"]) for r in found] == [
        (1, "Tr0ub4dor&3", "password"), (2, "aB3$x.9!k", "db_pwd"), (3, "it's 4 me", "secret")]
    made = lambda i: hashlib.sha256(str(i).encode()).hexdigest()
    findings = [row for i in range(80) for row in (
        (f'a password = "{made(i)[:4].upper()}{"!$&."[i % 4]}{made(i)[4:8]}" b', "s", True), (f"a password: {'required' if i % 2 else 'changeme'} b", "s", False))]
    grams = secret_scan.dictionary(spark.createDataFrame([("required changeme",)] * 3, "text string"))
    model = secret_scan.fit_filter(spark.createDataFrame(findings[:120], "text string, source string, is_secret boolean"), grams)
    held = spark.createDataFrame([(i, *r) for i, r in enumerate(findings[120:])], "doc_id long, text string, source string, is_secret boolean")
    assert {r["doc_id"] for r in secret_scan.scan_secrets(held, model, grams).collect()} == set(range(0, 40, 2))


def restated(text):
    """(number, found, word before, word after) of every candidate, one search after the other."""
    found, at, end = [], 0, 0
    while match := regex.compile(secret_scan.CANDIDATE, regex.ASCII).search(text, at):
        found.append((match.start(), match.end()))
        at = match.end()
    for number, (start, stop) in enumerate(found, 1):
        after = found[number][0] if number < len(found) else len(text)
        before = regex.search(r"([\p{L}_]+)[^\p{L}_]*$", text[max(end, start - 48):start].lower())
        behind = regex.match(r"[^\p{L}_]*([\p{L}_]+)", text[stop:min(after, stop + 48)].lower())
        yield number, text[start:stop], before[1] if before else "", behind[1] if behind else ""
        end = stop


def test_candidates_match_a_plain_search(spark):
    # Made-up texts from pieces of assignments, quotes, long values and words, among them a key of 700 characters.
    pick, parts = random.Random(4), ["token", "pass_word", "key", "=", ": ", '"', "'", " ", "\n", "š", "wörd", "a1B2", "-" * 9, "Zz9/" * 5, "x.", "$1", "\\"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(400)]
    texts += ["secret=" + "k3!" * 233 + "k end", 'token = "' + "long value " * 60 + '"', "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("s"))
    found = secret_scan.candidates(rows, keep=["doc_id"]).select("doc_id", "number", "found", "word_before", "word_after").collect()
    assert sorted(map(tuple, found)) == [(i, *one) for i, text in enumerate(texts) for one in restated(text or "")]
    assert [len(r["found"]) for r in found if r["doc_id"] in (400, 401)] == [700, 660]


def test_query_on_known_and_on_empty_tables(spark):
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(_findings(200, 230))], "doc_id long, text string, source string, is_secret boolean")
    findings = spark.createDataFrame(_findings(0, 60), "text string, source string, is_secret boolean")
    found = {r["doc_id"]: r["found_sha256"] for r in queries.found_secrets(documents, findings).collect()}
    want = {r["doc_id"]: hashlib.sha256(regex.search("[0-9a-f]{32,}", r["text"])[0].encode()).hexdigest() for r in documents.filter("is_secret").collect()}
    assert found == want
    assert queries.found_secrets(documents.limit(0), findings).count() == 0
    assert queries.found_secrets(documents, findings.limit(0)).count() == 0
