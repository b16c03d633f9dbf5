"""Trimming, sampling, splitting and feature queries over the stored adverts.

Each function takes a session and the folder of tables.  Training statistics
come from the trimmed model rows (or the v2 rows) and are applied to every
base row, as a fitted encoder is applied to new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numbers import to_number
from estatelens.functions.text import clean_label
from estatelens.operators import features as fe
from estatelens.operators.filters import model_ready_rows as ready_rows
from estatelens.operators.filters import trim_upper_pairs as upper_pairs
from estatelens.operators.listings import (MODELS, V2, apply_profile, first_seen, market_rows,
                                           model_rows, training_rows, trim_by_quantile as q_trim,
                                           v2_rows, with_clean_labels)
from estatelens.operators.ranking import split_train_test as seeded_split
from estatelens.operators.ranking import stride_sample as stride
from estatelens.operators.ranking import trim_by_rank as rank_trim
from estatelens.plans.sql_common import (BASE_ROWS_SQL, MARKET_ROWS_SQL, TRAINING_ROWS_SQL,
                                         V2_ROWS_SQL, label, utrim, with_ctes)
from estatelens.sources.tables import adverts

MODEL_COLUMNS = ["seq", "price", "area_m2", "land_m2", "year_built", "rooms", "energy_class",
                 "building_type", "location", "municipality"]


def _base(spark, root, cols=MODEL_COLUMNS):
    return first_seen(adverts(spark, root), cols)


def trim_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Model rows without exactly the cheapest and dearest 5 %, with positions."""
    rows = model_rows(adverts(spark, root), ["seq", "price"])
    return rank_trim(rows, "price", 0.05, min_rows=30, keep_position=True).select("seq", "price", "position")


TRIM_BY_RANK_SQL = with_ctes(TRAINING_ROWS_SQL, """
SELECT seq, price, position FROM model_pos
WHERE n_rows < 30 OR (position > greatest(1, floor(0.05 * n_rows))
                      AND position <= n_rows - greatest(1, floor(0.05 * n_rows)))""")


def trim_by_quantile(spark: SparkSession, root: str) -> DataFrame:
    """v2-profile rows between the 2 % and 98 % price quantiles, inclusive."""
    return q_trim(apply_profile(_base(spark, root, ["seq", "price", "area_m2"]), V2)).select("seq", "price")


TRIM_BY_QUANTILE_SQL = with_ctes(V2_ROWS_SQL, "SELECT seq, price FROM v2")


def trim_upper_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Area-price pairs below both 99th-percentile cut-offs, for the report's scatter plot."""
    rows = market_rows(adverts(spark, root), ["seq", "price", "area_m2"])
    rows = rows.filter(F.col("area_m2") < 1000)
    return upper_pairs(rows, "area_m2", "price", 0.99).select("seq", "area_m2", "price")


TRIM_UPPER_PAIRS_SQL = with_ctes(MARKET_ROWS_SQL + """,
pairs AS (SELECT seq, area_m2, price FROM market WHERE area_m2 IS NOT NULL AND area_m2 < 1000),
pa AS (SELECT area_m2, row_number() OVER (ORDER BY area_m2, seq) AS pos, count(*) OVER () AS n FROM pairs),
pp AS (SELECT price, row_number() OVER (ORDER BY price, seq) AS pos, count(*) OVER () AS n FROM pairs),
cut AS (SELECT (SELECT area_m2 FROM pa WHERE pos = least(floor(0.99 * n), n - 1) + 1) AS a_cut,
               (SELECT price FROM pp WHERE pos = least(floor(0.99 * n), n - 1) + 1) AS p_cut,
               (SELECT count(*) FROM pairs) AS n),
inside AS (SELECT count(*) AS k FROM pairs, cut WHERE area_m2 <= a_cut AND price <= p_cut)""", """
SELECT seq, area_m2, price FROM pairs, cut, inside
WHERE cut.n >= 5 AND ((area_m2 <= a_cut AND price <= p_cut) OR inside.k < 5)""")


def model_ready_rows(spark: SparkSession, root: str) -> DataFrame:
    """Market rows fit for the baseline model, land and year imputed from medians."""
    rows = market_rows(adverts(spark, root), ["seq", "price", "area_m2", "land_m2", "year_built"])
    return ready_rows(rows).select("seq", "price", "area_m2", "land_m2", "year_built")


MODEL_READY_ROWS_SQL = with_ctes(MARKET_ROWS_SQL + """,
med AS (SELECT median(land_m2) AS land_med, median(CASE WHEN year_built > 1900 THEN year_built END) AS year_med
        FROM market)""", """
SELECT seq, price, area_m2, coalesce(CAST(land_m2 AS DOUBLE), land_med) AS land_m2,
       coalesce(CAST(CASE WHEN year_built > 1900 THEN year_built END AS DOUBLE), year_med) AS year_built
FROM market, med
WHERE area_m2 > 0 AND price IS NOT NULL AND coalesce(land_m2, land_med) IS NOT NULL
  AND coalesce(CASE WHEN year_built > 1900 THEN year_built END, year_med) IS NOT NULL""")


def stride_sample(spark: SparkSession, root: str) -> DataFrame:
    """About 800 evenly spaced market listings in arrival order, for scatter plots."""
    rows = market_rows(adverts(spark, root), ["seq", "price", "area_m2"])
    return stride(rows, 800, "seq").select("seq", "area_m2", "price")


STRIDE_SAMPLE_SQL = with_ctes(MARKET_ROWS_SQL, """
SELECT seq, area_m2, price FROM (
  SELECT seq, area_m2, price, row_number() OVER (ORDER BY seq) - 1 AS i, count(*) OVER () AS n FROM market)
WHERE i % greatest(1, floor(n / 800)) = 0""")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the trimmed model rows with exact sizes."""
    return seeded_split(training_rows(adverts(spark, root), ["seq", "price"]), 0.8, 42).select("seq", "is_train")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with missing area, land, year and rooms filled by training medians."""
    train = training_rows(adverts(spark, root), ["seq", "price", "area_m2", "land_m2", "year_built", "rooms"])
    train = train.withColumn("rooms", to_number("rooms"))
    cols = ["area_m2", "land_m2", "year_built", "rooms"]
    return fe.impute_median(train, train, cols, 0.0).select("seq", *cols)


IMPUTE_MEDIAN_SQL = with_ctes(TRAINING_ROWS_SQL + f""",
t AS (SELECT seq, area_m2, land_m2, year_built,
        CASE WHEN regexp_matches(replace({utrim('rooms')}, ',', '.'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE))
             THEN TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE) END AS rooms FROM trimmed),
m AS (SELECT coalesce(median(area_m2), 0.0) AS a, coalesce(median(land_m2), 0.0) AS l,
             coalesce(median(year_built), 0.0) AS y, coalesce(median(rooms), 0.0) AS r FROM t)""", """
SELECT seq, coalesce(area_m2, a) AS area_m2, coalesce(land_m2, l) AS land_m2,
       coalesce(CAST(year_built AS DOUBLE), y) AS year_built, coalesce(rooms, r) AS rooms FROM t, m""")


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Room counts filled with the building type's median, else the global median."""
    base = with_clean_labels(_base(spark, root, ["seq", "rooms", "building_type"]), ["building_type"])
    base = base.withColumn("rooms_n", to_number("rooms"))
    return fe.impute_group_median(base, base, "rooms_n", "building_type", "rooms_filled").select("seq", "rooms_filled")


IMPUTE_GROUP_MEDIAN_SQL = with_ctes(BASE_ROWS_SQL + f""",
b AS (SELECT seq, {label('building_type')} AS bt,
        CASE WHEN regexp_matches(replace({utrim('rooms')}, ',', '.'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              AND isfinite(TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE))
             THEN TRY_CAST(replace({utrim('rooms')}, ',', '.') AS DOUBLE) END AS r FROM base),
g AS (SELECT bt, median(r) AS m FROM b WHERE bt IS NOT NULL GROUP BY bt),
a AS (SELECT median(r) AS m FROM b)""", """
SELECT seq, coalesce(r, CASE WHEN b.bt IS NOT NULL THEN g.m ELSE a.m END) AS rooms_filled
FROM b LEFT JOIN g ON b.bt = g.bt, a""")


def encode_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Building types coded by frequency rank among training rows; unseen get 0."""
    cols = ["seq", "price", "area_m2", "year_built", "building_type"]
    train = training_rows(adverts(spark, root), cols)
    train = train.withColumn("building_type", F.coalesce(F.col("building_type"), F.lit("")))
    base = with_clean_labels(_base(spark, root, ["seq", "building_type"]), ["building_type"])
    base = base.withColumn("building_type", F.coalesce(F.col("building_type"), F.lit("")))
    return fe.encode_by_frequency(train, base, "building_type", "type_code").select("seq", "type_code")


ENCODE_BY_FREQUENCY_SQL = with_ctes(TRAINING_ROWS_SQL + """,
c AS (SELECT coalesce(building_type, '') AS bt, count(*) AS n, min((price, seq)) AS first FROM trimmed GROUP BY 1),
codes AS (SELECT bt, CAST(row_number() OVER (ORDER BY n DESC, first) - 1 AS INTEGER) AS code FROM c)""", f"""
SELECT seq, coalesce(code, 0) AS type_code
FROM base LEFT JOIN codes ON coalesce({label('base.building_type')}, '') = codes.bt""")


def encode_by_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Places coded by rank of median training price; blank and unseen get the middle code."""
    train = training_rows(adverts(spark, root), MODEL_COLUMNS)
    base = with_clean_labels(_base(spark, root, ["seq", "location", "municipality"]))
    return fe.encode_by_median_price(train, base, "place", "place_code").select("seq", "place_code")


ENCODE_BY_MEDIAN_PRICE_SQL = with_ctes(TRAINING_ROWS_SQL + """,
c AS (SELECT place, median(price) AS m, min((price, seq)) AS first FROM trimmed WHERE place IS NOT NULL GROUP BY 1),
codes AS (SELECT place, CAST(row_number() OVER (ORDER BY m, first) - 1 AS INTEGER) AS code FROM c),
mid AS (SELECT CAST(floor(count(*) / 2) AS INTEGER) AS mid FROM codes)""", f"""
SELECT seq, coalesce(code, mid) AS place_code
FROM base LEFT JOIN codes ON coalesce({label('base.municipality')}, {label('base.location')}) = codes.place, mid""")


def _v2_labeled(spark, root):
    rows = v2_rows(adverts(spark, root), ["seq", "price", "area_m2", "building_type", "location", "municipality"])
    return rows


def target_encode(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed mean log price per building type and per place, learned on v2 rows."""
    train = _v2_labeled(spark, root).withColumn("y", F.log("price"))
    train = train.withColumn("type_cat", F.coalesce(F.col("building_type"), F.lit("Drugo")))
    base = with_clean_labels(_base(spark, root, ["seq", "building_type", "location", "municipality"]))
    base = base.withColumn("type_cat", F.coalesce(F.col("building_type"), F.lit("Drugo")))
    out = fe.target_encode(train, base, "type_cat", "type_enc", 10.0)
    out = fe.target_encode(train, out, "place", "place_enc", 10.0)
    return out.select("seq", "type_enc", "place_enc")


TARGET_ENCODE_SQL = with_ctes(V2_ROWS_SQL + """,
g AS (SELECT avg(ln(price)) AS g FROM v2),
te AS (SELECT coalesce(building_type, 'Drugo') AS c, (count(*) * avg(ln(price)) + 10 * any_value(g)) / (count(*) + 10) AS e
       FROM v2, g GROUP BY 1),
pe AS (SELECT place AS c, (count(*) * avg(ln(price)) + 10 * any_value(g)) / (count(*) + 10) AS e
       FROM v2, g WHERE place IS NOT NULL GROUP BY 1)""", f"""
SELECT seq, coalesce(te.e, g.g) AS type_enc, coalesce(pe.e, g.g) AS place_enc
FROM base LEFT JOIN te ON coalesce({label('base.building_type')}, 'Drugo') = te.c
LEFT JOIN pe ON coalesce({label('base.municipality')}, {label('base.location')}) = pe.c, g""")


def place_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per place, median price over median area (with a global fallback) and its log1p."""
    train = _v2_labeled(spark, root)
    base = with_clean_labels(_base(spark, root, ["seq", "location", "municipality"]))
    return fe.place_price_index(train, base).select("seq", "place_index", "place_feature")


PLACE_PRICE_INDEX_SQL = with_ctes(V2_ROWS_SQL + """,
pi AS (SELECT place, median(price) / median(area_m2) AS idx FROM v2 WHERE place IS NOT NULL GROUP BY 1),
fb AS (SELECT median(price / area_m2) AS f FROM v2)""", f"""
SELECT seq, coalesce(idx, f) AS place_index, ln(1 + coalesce(idx, f)) AS place_feature
FROM base LEFT JOIN pi ON coalesce({label('base.municipality')}, {label('base.location')}) = pi.place, fb""")


def type_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Per building type, median price per m² over training rows (with fallbacks) and its log1p."""
    train = training_rows(adverts(spark, root), MODEL_COLUMNS)
    base = with_clean_labels(_base(spark, root, ["seq", "building_type"]), ["building_type"])
    return fe.type_price_index(train, base).select("seq", "type_index", "type_feature")


TYPE_PRICE_INDEX_SQL = with_ctes(TRAINING_ROWS_SQL + """,
r AS (SELECT building_type, price / area_m2 AS r FROM trimmed WHERE area_m2 > 0),
ti AS (SELECT building_type, median(r) AS idx FROM r WHERE building_type IS NOT NULL GROUP BY 1),
fb AS (SELECT coalesce(median(r), 2000.0) AS f FROM r)""", f"""
SELECT seq, coalesce(idx, f) AS type_index, ln(1 + coalesce(idx, f)) AS type_feature
FROM base LEFT JOIN ti ON {label('base.building_type')} = ti.building_type, fb""")


def log_target(spark: SparkSession, root: str) -> DataFrame:
    """Log-price target of the model rows and its plain and capped back-transforms."""
    rows = model_rows(adverts(spark, root), ["seq", "price"])
    y = F.log("price")
    return rows.select("seq", y.alias("y"), F.exp(y).alias("price_back"),
                       F.exp(F.least(y, F.lit(15.0))).alias("price_back_capped"))


LOG_TARGET_SQL = with_ctes(TRAINING_ROWS_SQL, """
SELECT seq, ln(price) AS y, exp(ln(price)) AS price_back, exp(least(ln(price), 15)) AS price_back_capped FROM model""")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of area, land and year with training means and sample deviations."""
    cols = ["area_m2", "land_m2", "year_built"]
    train = training_rows(adverts(spark, root), ["seq", "price"] + cols)
    base = _base(spark, root, ["seq"] + cols)
    base = (base.withColumn("area_m2", F.when(F.col("area_m2") < 5000, F.col("area_m2")))
            .withColumn("year_built", F.when(F.col("year_built") > 1900, F.col("year_built"))))
    names = {"area_m2": "z_area", "land_m2": "z_land", "year_built": "z_year"}
    return fe.standardize(train, base, cols, names=names).select("seq", "z_area", "z_land", "z_year")


STANDARDIZE_SQL = with_ctes(TRAINING_ROWS_SQL + """,
s AS (SELECT avg(area_m2) AS am, CASE WHEN coalesce(stddev_samp(area_m2), 0) = 0 THEN 1 ELSE stddev_samp(area_m2) END AS asd,
             avg(land_m2) AS lm, CASE WHEN coalesce(stddev_samp(land_m2), 0) = 0 THEN 1 ELSE stddev_samp(land_m2) END AS lsd,
             avg(year_built) AS ym, CASE WHEN coalesce(stddev_samp(year_built), 0) = 0 THEN 1 ELSE stddev_samp(year_built) END AS ysd
      FROM trimmed)""", """
SELECT seq, (CASE WHEN area_m2 < 5000 THEN area_m2 END - am) / asd AS z_area, (land_m2 - lm) / lsd AS z_land,
       (CASE WHEN year_built > 1900 THEN year_built END - ym) / ysd AS z_year FROM base, s""")
