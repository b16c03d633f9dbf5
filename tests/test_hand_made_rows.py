"""Queries with few rows whose expected results can be written down.  All rows are made up for the tests."""

from estatelens.operators.details import pivot_attributes
from estatelens.operators.market import typical_property


def test_pivot_attributes(spark):
    rows = [
        (1, 3, "Cena:", "250.000,00 EUR"), (1, 5, "CENA", "9.999.999"), (1, 1, "Cena na m2", "2.000"),
        (1, 2, " Lokacija ", " Bled "), (1, 4, "Občina:", "Radovljica"), (1, 6, "Vrsta objekta", "Samostojna"),
        (1, 7, "Neto površina", "1.234 m2"), (1, 8, "Površina parcele", "600 m2"), (1, 9, "Število sob", " 4 "),
        (1, 10, "Leto gradnje", "zgrajeno 1987"), (1, 11, "Energetski razred", "B2 (50 kWh na m2)"), (1, 12, " : ", "x"),
        (2, 1, "Cena", "po dogovoru"), (2, 2, "Cena", "300000"), (2, 3, "Leto", "2031"),
        (3, 1, "Telefon", "-"), (3, 2, None, None),
    ]
    df = spark.createDataFrame(rows, "detail_id long, pos int, key string, value string").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in pivot_attributes(df).collect()}
    assert got == {
        1: (250000.0, "Bled", "Radovljica", "Samostojna", 1234.0, 600.0, "4", 1987, "B2 (50 kWh"),
        2: (None,) * 9,  # the first price counts although it cannot be read
    }


def test_typical_property(spark):
    schema = "area_m2 double, land_m2 double, year_built int, rooms string"
    rows = [(100.0, 401.0, 1990, "3"), (121.0, None, 1800, "2,5"), (None, 400.0, 2001, "nan"), (None, None, None, "3d")]
    # Medians 110.5, 400.5, 1995.5 and 2.75: halves go to the even neighbour, years are cut.
    assert tuple(typical_property(spark.createDataFrame(rows, schema)).first()) == (110.0, 400.0, 1995, 2.8)
    assert tuple(typical_property(spark.createDataFrame([], schema)).first()) == (150.0, 500.0, 1990, 4.0)
