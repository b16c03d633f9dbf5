"""Filling gaps of stored adverts from detail pages, on rows made up for the test."""

from estatelens.operators.details import FILLED_FIELDS, fill_gaps


def test_gaps_take_the_first_page_with_a_value(spark):
    columns = ", ".join(f"{c} {t}" for c, t in FILLED_FIELDS.items())
    base = spark.createDataFrame(
        [(1, "u/", None, " hiša ", None, 0.0, None, " ", None), (2, "v/", "Bled", None, 5.0, None, 1990, "3", "x"),
         (3, "w/", "\t", None, None, None, None, None, None)], f"seq long, url string, {columns}")
    pairs = spark.createDataFrame(
        [(7, " u", 1, "Občina:", "  "), (7, " u", 2, "Leto gradnje", "1985"), (7, " u", 3, "Energetski razred", "b 35 kWh"),
         (8, "u/", 1, "občina", "Kranj"), (8, "u/", 2, "leto", "1999"), (8, "u/", 3, "Velikost", "1.120,5 m2"),
         (8, "u/", 4, "Vrsta", "Stanovanje"), (8, "u/", 5, "Parcela", "300 m2"), (8, "u/", 6, "Sobe", "4-sobno"),
         (9, "v/", 1, "Energetski razred", "C"), (9, "v/", 2, "energetski razred 2", "D"), (9, "v/", 3, "Tip objekta", "Vila"),
         (5, "v/", 1, "Energetski razred", "Bx")], "detail_id long, url string, pos int, key string, value string")
    got = {r["seq"]: tuple(r)[1:] for r in fill_gaps(base, pairs).collect()}
    assert got == {1: ("Kranj", " hiša ", 1120.0, 0.0, 1985, "4-sobno", "B", 5),
                   2: ("Bled", "Vila", 5.0, None, 1990, "3", "x", 1),
                   3: (None, None, None, None, None, None, None, 0)}
    again = fill_gaps(fill_gaps(base, pairs).join(base.select("seq", "url"), "seq"), pairs)
    assert again.filter("filled > 0").count() == 0
