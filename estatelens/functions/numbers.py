"""Typing of free-text numbers, years, prices and energy classes.

Each helper returns a Column.  ``try_cast`` alone accepts ``NaN``, ``inf`` and
suffixes such as ``3d``, so numbers are matched against a strict pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import _col, trim_ws

# A plain decimal number: optional sign, digits with an optional fraction (or a
# fraction alone) and an optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Energy classes and their ordinal scores, best first.
ENERGY_SCORES = {"A+": 8, "A": 7, "B": 6, "C": 5, "D": 4, "E": 3, "F": 2, "G": 1}
# Bounds of a plausible advertised price in detail pages, exclusive.
DETAIL_PRICE_BOUNDS = (5_000, 50_000_000)
# Bounds of a plausible area in detail pages, exclusive.
DETAIL_AREA_BOUNDS = (0, 500_000)


def to_number(c) -> Column:
    """Trimmed text with ',' read as '.', as a finite double; otherwise null."""
    s = F.regexp_replace(trim_ws(c), ",", ".")
    v = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_price_text(c, bounds=DETAIL_PRICE_BOUNDS) -> Column:
    """Euro amount from free text such as ``495.000,00 €``.

    A plain decimal number is truncated to its integer part.  Anything else
    loses one trailing ``,dd`` with its unit, and the remaining digits are the
    amount.  Values outside the open ``bounds`` are null.
    """
    v = trim_ws(c)
    plain = v.rlike(r"^[0-9]+(\.[0-9]+)?$")
    stripped = F.regexp_replace(F.regexp_replace(v, r",\d{1,2}\s*\S*\s*$", ""), r"[^0-9]", "")
    digits = F.when(stripped != "", stripped)
    amount = F.when(plain, F.floor(v.cast("double"))).otherwise(digits.try_cast("double"))
    lo, hi = bounds
    return F.when((amount > lo) & (amount < hi), amount.cast("double"))


def parse_area_text(c, bounds=DETAIL_AREA_BOUNDS) -> Column:
    """Square metres from text: the first number, '.' as thousands, ',' as decimals."""
    raw = F.regexp_extract(_col(c), r"(\d+(?:[.,]\d+)?)", 1)
    num = F.regexp_replace(F.regexp_replace(raw, r"\.", ""), ",", ".")
    v = F.when(raw != "", num.try_cast("double"))
    lo, hi = bounds
    return F.when((v > lo) & (v < hi), v)


def parse_year_text(c, as_of_year: int = 2026) -> Column:
    """First stand-alone 19xx or 20xx; null when later than ``as_of_year + 2``."""
    raw = F.regexp_extract(_col(c), r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])", 1)
    y = F.when(raw != "", raw.cast("int"))
    return F.when(y <= as_of_year + 2, y)


def energy_score(c) -> Column:
    """Ordinal score of an energy class, A+ = 8 down to G = 1; others null."""
    key = F.upper(trim_ws(c))
    pairs = []
    for k, v in ENERGY_SCORES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def energy_class_of_score(c) -> Column:
    """Inverse of :func:`energy_score` for whole scores 1..8."""
    pairs = []
    for k, v in ENERGY_SCORES.items():
        pairs += [F.lit(v), F.lit(k)]
    return F.try_element_at(F.create_map(*pairs), _col(c).cast("int"))


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero, as Spark's ``round`` does."""
    return F.round(_col(c), scale)


def plain_number_text(c) -> Column:
    """Shortest decimal text of a double with no exponent and no '.0' on whole values."""
    x = _col(c)
    as_dec = x.cast("decimal(38,10)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, r"0+$", ""), r"\.$", "")
    whole = F.when((x == F.floor(x)) & (F.abs(x) < 1e18), x.cast("bigint").cast("string"))
    return F.coalesce(whole, F.when(x.isNotNull(), trimmed))
