"""Field typing rules on small hand-made values, including awkward ones."""

from pyspark.sql import functions as F

from estatelens.functions import numbers as nb
from estatelens.functions import text as tx


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_prices(spark):
    values = ["495000.00", "495.000,00 €", "5000", "5001", "50000000", "495,000", "po dogovoru",
              "800.00", None, "  1.250.000 EUR  "]
    assert _eval(spark, values, nb.parse_price_text) == [
        495000, 495000, None, 5001, None, None, None, None, None, 1250000]


def test_areas(spark):
    values = ["114,00 m²", "1.250 m²", "1.234,56 m²", "114.5", "0 m²", "500000", "/", None]
    assert _eval(spark, values, nb.parse_area_text) == [114, 1250, 1234, 1145, None, None, None, None]


def test_years(spark):
    values = ["1986", "l. 1975, adapt. 2010", "2028", "2029", "1890", "11975", "leto 2001x", None]
    assert _eval(spark, values, lambda c: nb.parse_year_text(c, 2026)) == [
        1986, 1975, 2028, None, None, None, 2001, None]


def test_numbers(spark):
    values = ["2,5", " 3 ", "1e3", "1.234,5", "nan", "inf", "3d", "3-sobno", "", None, "\t4 ", ".5", "1e999"]
    assert _eval(spark, values, nb.to_number) == [2.5, 3.0, 1000.0, None, None, None, None, None, None, None,
                                                  4.0, 0.5, None]


def test_energy(spark):
    values = ["a+", "G", " B ", "B2", "n/a", None, "A"]
    assert _eval(spark, values, nb.energy_score) == [8, 1, 6, None, None, None, 7]


def test_title_case(spark):
    values = ["KRANJSKA GORA, CENTER", "ŠMARJE-SAP", ", X", "  novo   mesto ", "2A ulica"]
    assert _eval(spark, values, tx.location_from_title) == [
        "Kranjska Gora", "Šmarje-Sap", None, "Novo   Mesto", "2A Ulica"]


def test_trim_and_urls(spark):
    values = ["\t a  ", "   ", None, "x　"]
    assert _eval(spark, values, tx.clean_label) == ["a", None, None, "x"]
    urls = [" https://a/b", "https://a/b/", "", None, "https://a/b/\t"]
    assert _eval(spark, urls, tx.canonical_url) == ["https://a/b/", "https://a/b/", None, None, "https://a/b/"]
    once = _eval(spark, urls, tx.canonical_url)
    assert _eval(spark, once, tx.canonical_url) == once


def test_plain_number_text(spark):
    values = [1.0, 495000.0, 12345678.5, 0.25, 2.675, None, -3.0]
    assert _eval(spark, values, nb.plain_number_text, "double") == [
        "1", "495000", "12345678.5", "0.25", "2.675", None, "-3"]


def test_trim_matches_white_space_class(spark):
    """The character-set trim strips exactly what the regular-expression class strips."""
    import random
    rng = random.Random(3)
    alphabet = list(tx.WHITE_SPACE_CHARS) + ["a", "Ž", "\u200b", "\x1c", "/", "-"]
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(300)]
    by_class = F.regexp_replace(F.col("v"), f"^{tx.WHITE_SPACE}+|{tx.WHITE_SPACE}+$", "")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(by_class.alias("a"), tx.trim_ws("v").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
    assert any(r["a"] != v for r, v in zip(rows, values))
