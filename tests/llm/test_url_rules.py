"""URL rules against regular expressions that say the same, one rule at a time."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estatelens.llm import queries, url_rules
from estatelens.llm.words import text_buffer


def restated(url, rules, default="allow"):
    """Host, path, rule and verdict of a URL, with one regular expression per rule."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        parts = (".*" if p == "**" else "[^/]*" if p == "*" else "[^/]" if p == "?" else re.escape(p)
                 for p in re.split(r"(\*\*|\*|\?)", rule))
        if re.match(rf"(?:[^/]*\.)?{''.join(parts)}", host + path, re.S):
            return host, path, rule, verdict
    return host, path, None, default


URLS = [None, "", "no scheme/x", "http://", "http://NET/", "http://a.net", "http://a.net/", "https://x.Example.NET/en/1?x=/fr/", "http://example.net/en",
        "http://notexample.net/en/1", "http://example.com/de/1.html#top", "http://a.b.example.com/de/", "http://example.com/DE/", "http://y.org/fr/?a://b",
        "http://org/fr/", "http://a.com/x.net/", "http://a.com?u=http://b.net/", "x://y://net/", "http://a.net:80/", "http://éa.net/ü/\U0001f600",
        "http://a.org/fr/" + "long/" * 5000, "http://a.net/"] * 2


@pytest.mark.parametrize("rules", [url_rules.RULES, [], [("block", "*/**.pdf"), ("allow", "a.*/?/"), ("block", f"{'a' * 70}.com/"), ("block", "??.net/ü/?")]])
def test_judged_like_expressions(spark, rules):
    extra = [f"http://{'a' * 70}.com/", "http://a.com/x/y.pdf", "http://a.com/x/"]
    pages = spark.createDataFrame(list(enumerate(URLS + extra)), "page_id long, url string").repartition(3)
    found = {r["id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {i: restated(url, rules) for i, url in enumerate(URLS + extra)}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab./*?é", min_size=1, max_size=8), min_size=1, max_size=30), st.lists(st.text("ab./é", max_size=12), min_size=1, max_size=8))
def test_any_rules_on_any_places(rules, places):
    ordered = sorted(rules, key=lambda r: -len(r))
    found = url_rules.first_fitting(*text_buffer(pa.array(places)), url_rules.compile_rules(ordered))
    for place, number in zip(places, found):
        host, slash, path = place.partition("/")
        assert (ordered[number] if number >= 0 else None) == restated(f"x://{place}", [("block", r) for r in ordered])[2]


def test_empty_table_and_clashing_columns(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, host int, rule int").write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.judged_urls(spark, str(tmp_path)).collect() == []
