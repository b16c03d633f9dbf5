"""Typing of detail-page key/value pairs into listing fields.

Keys are free text in the portal's language.  A key is normalised (lower
case, colons removed, trimmed) and the first matching rule picks the field;
per detail page and field the pair with the smallest position wins.  The
pivot names its output values explicitly, so it needs no extra pass to find
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numbers import parse_area_text, parse_price_text, parse_year_text
from estatelens.functions.text import canonical_url, clean_label, trim_ws

# Substrings that pick a field from a normalised key, as (field, all of, any of, none of).
KEY_RULES = [
    ("price", [], ["cena"], ["m2", "m²"]),
    ("location", [], ["kraj", "mesto"], []),
    ("municipality", [], ["občin", "obcin"], []),
    ("building_type", [], ["vrst", "tip obj"], ["energet"]),
    ("area_m2", [], ["površin", "povrsina", "velikost", "neto"], ["parcel", "zemlj"]),
    ("land_m2", [], ["parcel", "zemljišč", "zemljisc"], []),
    ("rooms", [], ["sob"], []),
    ("year_built", [], ["leto", "gradnj", "zgrajen"], []),
    ("energy_class", [], ["energetsk", "razred"], []),
]
# Keys that name the location exactly.
LOCATION_KEYS = ["lokacija", "naslov"]
FIELDS = [r[0] for r in KEY_RULES]
AREA_KEYS = ["površin", "povrsina", "velikost", "neto", "parcel", "zemljišč", "zemljisc"]
YEAR_KEYS = ["leto", "gradnj", "zgrajen"]


def normalized_key(c="key") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return trim_ws(F.regexp_replace(F.lower(col), ":", ""))


def _any(k: Column, words) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | k.contains(w)
    return out


def field_of_key(k: Column) -> Column:
    """The listing field a normalised key names, or null."""
    expr = F.lit(None).cast("string")
    for field, _, any_of, none_of in reversed(KEY_RULES):
        cond = _any(k, any_of)
        if field == "location":
            cond = k.isin(LOCATION_KEYS) | cond
        if none_of:
            cond = cond & ~_any(k, none_of)
        expr = F.when(cond, F.lit(field)).otherwise(expr)
    return F.when(k != "", expr)


def price_rows(pairs: DataFrame) -> DataFrame:
    k = normalized_key()
    return (pairs.filter(k.contains("cena") & ~k.contains("m2") & ~k.contains("m²"))
            .select("detail_id", "pos", parse_price_text("value").alias("price")))


def area_rows(pairs: DataFrame) -> DataFrame:
    return (pairs.filter(_any(normalized_key(), AREA_KEYS))
            .select("detail_id", "pos", parse_area_text("value").alias("area_m2")))


def year_rows(pairs: DataFrame, as_of_year: int = 2026) -> DataFrame:
    return (pairs.filter(_any(normalized_key(), YEAR_KEYS))
            .select("detail_id", "pos", parse_year_text("value", as_of_year).alias("year_built")))


def pivot_attributes(pairs: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """One row of typed listing fields per detail page that has a matched key."""
    tagged = (pairs.withColumn("_field", field_of_key(normalized_key()))
              .filter(F.col("_field").isNotNull()))
    wide = (tagged.groupBy("detail_id").pivot("_field", FIELDS)
            .agg(F.min_by("value", "pos")))
    for f in FIELDS:
        if f not in wide.columns:
            wide = wide.withColumn(f, F.lit(None).cast("string"))
    return wide.select(
        "detail_id",
        parse_price_text("price").alias("price"),
        trim_ws("location").alias("location"),
        trim_ws("municipality").alias("municipality"),
        trim_ws("building_type").alias("building_type"),
        parse_area_text("area_m2").alias("area_m2"),
        parse_area_text("land_m2").alias("land_m2"),
        trim_ws("rooms").alias("rooms"),
        parse_year_text("year_built", as_of_year).alias("year_built"),
        F.substring(trim_ws("energy_class"), 1, 10).alias("energy_class"))


FILLED_FIELDS = {"municipality": "string", "building_type": "string", "area_m2": "double", "land_m2": "double",
                 "year_built": "int", "rooms": "string", "energy_class": "string"}


def fill_gaps(base: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fill missing attributes of stored adverts from their detail pages; present values stay as they are.

    ``base`` has one row per advert with its canonical ``url``.  A gap takes the value
    of the smallest ``detail_id`` that has one.  Of an energy class only a leading
    A+ or A to G counts.  ``filled`` is the number of gaps filled.
    """
    owner = pairs.groupBy("detail_id").agg(canonical_url(F.min_by("url", "pos")).alias("url"))
    known = (pivot_attributes(pairs).withColumn("energy_class", F.upper(F.regexp_extract(
        "energy_class", r"(?U)^(A\+|a\+|[A-Ga-g])(?=\s|$)", 1))))
    found = [clean_label(c) if kind == "string" else F.col(c) for c, kind in FILLED_FIELDS.items()]
    known = (known.select("detail_id", *[v.alias(c) for v, c in zip(found, FILLED_FIELDS)]).join(owner, "detail_id")
             .groupBy("url").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("detail_id"))).alias(f"_{c}")
                                   for c in FILLED_FIELDS]))
    gap = {c: (clean_label(c) if kind == "string" else F.col(c)).isNull() for c, kind in FILLED_FIELDS.items()}
    filled = sum((F.when(gap[c] & F.col(f"_{c}").isNotNull(), 1).otherwise(0) for c in FILLED_FIELDS), F.lit(0))
    return base.join(known, "url", "left").select(
        "seq", *[F.when(gap[c], F.col(f"_{c}")).otherwise(F.col(c)).cast(kind).alias(c) for c, kind in FILLED_FIELDS.items()],
        filled.cast("int").alias("filled"))
