"""Feature pipelines of the model profiles.

A :class:`FeatureModel` is fitted on training rows and applied to any table
with the listing columns.  What it learns is a handful of scalars (medians,
means) and small lookup tables (one row per category), so applying it is a
few equi-joins and a ``VectorAssembler``.  It can be saved next to a Spark
ML model and loaded back.

Profiles and their features, in order:

* ``models``: area, land, year, rooms, energy score, building type coded by
  frequency, place coded by median price;
* ``valuation``: area, land, year, rooms, energy score, type and place coded
  by median price, log1p of the type's median price per m²;
* ``v2``: log1p area, log1p land, age, rooms (building-type median first),
  energy score (unknown = 4), smoothed target means of type and place, and
  log1p of the place's price index;
* ``report``: area, land, year, rooms, type by frequency, place by median price.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numbers import energy_score, to_number
from estatelens.operators import features as fe
from estatelens.operators.ranking import exact_median

PROFILE_FEATURES = {
    "models": ["area_m2", "land_m2", "year_built", "rooms_n", "energy", "type_code", "place_code"],
    "report": ["area_m2", "land_m2", "year_built", "rooms_n", "type_code", "place_code"],
    "valuation": ["area_m2", "land_m2", "year_built", "rooms_n", "energy", "type_code", "place_code",
                  "type_feature"],
    "v2": ["log_area", "log_land", "age", "rooms_n", "energy", "type_enc", "place_enc", "place_feature"],
}
MEDIAN_COLUMNS = ["area_m2", "land_m2", "year_built", "rooms_n", "energy"]
V2_DEFAULT_ENERGY = 4.0


def prepare(df: DataFrame) -> DataFrame:
    """Typed inputs every profile reads: numeric rooms and energy score, type labels."""
    out = df
    if "rooms" in out.columns and dict(out.dtypes)["rooms"] == "string":
        out = out.withColumn("rooms_n", to_number("rooms"))
    elif "rooms" in out.columns:
        out = out.withColumn("rooms_n", F.col("rooms").cast("double"))
    if "energy_class" in out.columns:
        out = out.withColumn("energy", energy_score("energy_class").cast("double"))
    return out


class FeatureModel:
    """Fitted feature pipeline of one profile."""

    def __init__(self, profile: str, scalars: dict, tables: dict[str, DataFrame], as_of_year: int = 2026):
        self.profile = profile
        self.scalars = scalars
        self.tables = tables
        self.as_of_year = as_of_year

    @property
    def features(self) -> list[str]:
        return PROFILE_FEATURES[self.profile]

    @classmethod
    def fit(cls, train: DataFrame, profile: str, as_of_year: int = 2026) -> "FeatureModel":
        train = prepare(train)
        tables: dict[str, DataFrame] = {}
        scalars: dict = {}
        if profile == "v2":
            train = _v2_base(train, as_of_year)
            groups = train.groupBy("type_v2").agg(F.median("rooms_n").alias("_room_med"))
            tables["rooms_by_type"] = groups
            scalars["rooms_global"] = train.agg(F.median("rooms_n")).first()[0]
            filled = _fill_rooms(train, groups, scalars["rooms_global"])
            med = filled.agg(F.median("rooms_n").alias("r"), F.median("age").alias("a")).first()
            scalars["rooms_median"] = med["r"] if med["r"] is not None else 0.0
            scalars["age_median"] = med["a"] if med["a"] is not None else 0.0
            y = train.withColumn("_y", F.log("price"))
            scalars["global_mean"] = y.agg(F.avg("_y")).first()[0]
            for cat, name in (("type_v2", "type_enc"), ("place", "place_enc")):
                tables[name] = (y.filter(F.col(cat).isNotNull()).groupBy(cat)
                                .agg(F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_m"))
                                .select(F.col(cat).alias("_cat"),
                                        ((F.col("_n") * F.col("_m") + 10.0 * scalars["global_mean"])
                                         / (F.col("_n") + 10.0)).alias(name)))
            tables["place_index"] = (train.filter(F.col("place").isNotNull()).groupBy("place")
                                     .agg((F.median("price") / F.median("area_m2")).alias("place_index")))
            scalars["place_index_fallback"] = exact_median(train, F.try_divide(F.col("price"), F.col("area_m2")))
        else:
            med = train.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in MEDIAN_COLUMNS]).first()
            scalars["medians"] = {c: (med[c] if med[c] is not None else 0.0) for c in MEDIAN_COLUMNS}
            type_cat = train.withColumn("building_type", F.coalesce("building_type", F.lit("")))
            if profile in ("models", "report"):
                tables["type_code"] = fe.frequency_codes(type_cat, "building_type").withColumnRenamed("_code", "type_code")
                scalars["type_default"] = 0
            else:
                tables["type_code"] = fe.median_price_codes(train, "building_type").withColumnRenamed("_code", "type_code")
            tables["place_code"] = fe.median_price_codes(train, "place").withColumnRenamed("_code", "place_code")
            if profile == "valuation":
                types, overall = fe.ratio_index(train, "building_type")
                tables["type_index"] = types.withColumnRenamed("_idx", "type_index")
                scalars["type_index_fallback"] = overall if overall is not None else 2000.0
        # The learned tables have one row per category: checkpointing them cuts the
        # lineage back to the training rows at a negligible cost.
        tables = {k: v.checkpoint(eager=True) for k, v in tables.items()}
        if profile not in ("v2", "models", "report"):
            scalars["type_default"] = tables["type_code"].count() // 2
        if profile != "v2":
            scalars["place_default"] = tables["place_code"].count() // 2
        return cls(profile, scalars, tables, as_of_year)

    @classmethod
    def from_lookups(cls, lookups: DataFrame, medians: DataFrame) -> "FeatureModel":
        """The ``valuation`` pipeline from the tables saved for comparables, which hold all that :meth:`fit` would learn."""
        types, places = (lookups.filter(F.col("tier") == tier) for tier in ("type", "place"))
        overall, middle = lookups.filter("tier = 'all'").first(), medians.first()
        names = {"area_m2": "area", "land_m2": "land", "year_built": "year", "rooms_n": "rooms", "energy": "energy"}
        scalars = {"medians": {c: float(middle[name] or 0.0) for c, name in names.items()},
                   "type_default": types.count() // 2, "place_default": places.count() // 2,
                   "type_index_fallback": overall["median_ppm"] if overall and overall["median_ppm"] is not None else 2000.0}
        tables = {"type_code": types.select("building_type", F.col("price_code").alias("type_code")),
                  "place_code": places.select("place", F.col("price_code").alias("place_code")),
                  "type_index": types.select("building_type", F.col("median_ppm").alias("type_index"))}
        return cls("valuation", scalars, tables)

    def transform(self, df: DataFrame) -> DataFrame:
        out = prepare(df)
        s = self.scalars
        if self.profile == "v2":
            out = _v2_base(out, self.as_of_year)
            out = _fill_rooms(out, self.tables["rooms_by_type"], s["rooms_global"])
            out = out.withColumn("rooms_n", F.coalesce("rooms_n", F.lit(s["rooms_median"])))
            out = out.withColumn("age", F.coalesce(F.col("age").cast("double"), F.lit(s["age_median"])))
            out = out.withColumn("energy", F.coalesce("energy", F.lit(V2_DEFAULT_ENERGY)))
            g = F.lit(s["global_mean"])
            te = self.tables["type_enc"]
            out = out.join(te, out["type_v2"] == te["_cat"], "left").drop("_cat")
            pe = self.tables["place_enc"]
            out = out.join(pe, out["place"] == pe["_cat"], "left").drop("_cat")
            out = out.withColumn("type_enc", F.coalesce("type_enc", g)).withColumn("place_enc", F.coalesce("place_enc", g))
            out = out.join(self.tables["place_index"], "place", "left")
            out = out.withColumn("place_index", F.coalesce("place_index", F.lit(s["place_index_fallback"])))
            out = out.withColumn("place_feature", F.log1p("place_index"))
        else:
            for c, m in s["medians"].items():
                out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(float(m))))
            tc = self.tables["type_code"]
            key = F.coalesce(out["building_type"], F.lit("")) if self.profile in ("models", "report") else out["building_type"]
            out = out.withColumn("_tkey", key)
            out = out.join(tc.withColumnRenamed("building_type", "_tkey"), "_tkey", "left").drop("_tkey")
            out = out.withColumn("type_code", F.coalesce("type_code", F.lit(s["type_default"])).cast("double"))
            out = out.join(self.tables["place_code"], "place", "left")
            out = out.withColumn("place_code", F.coalesce("place_code", F.lit(s["place_default"])).cast("double"))
            if self.profile == "valuation":
                out = out.join(self.tables["type_index"], "building_type", "left")
                out = out.withColumn("type_feature", F.log1p(F.coalesce("type_index", F.lit(s["type_index_fallback"]))))
        for c in self.features:
            out = out.withColumn(c, F.col(c).cast("double"))
        return VectorAssembler(inputCols=self.features, outputCol="features").transform(out)

    def save(self, path: str) -> None:
        spark = next(iter(self.tables.values())).sparkSession
        for name, t in self.tables.items():
            t.write.mode("overwrite").parquet(f"{path}/tables/{name}")
        meta = {"profile": self.profile, "scalars": self.scalars, "as_of_year": self.as_of_year,
                "tables": sorted(self.tables)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        tables = {n: spark.read.parquet(f"{path}/tables/{n}") for n in meta["tables"]}
        return cls(meta["profile"], meta["scalars"], tables, meta["as_of_year"])


def _v2_base(df: DataFrame, as_of_year: int) -> DataFrame:
    age = F.lit(as_of_year) - F.col("year_built")
    land = F.greatest(F.coalesce(F.col("land_m2"), F.lit(0.0)), F.lit(0.0))
    return (df.withColumn("age", F.when(age.between(0, 200), age))
            .withColumn("log_area", F.log1p(F.greatest(F.col("area_m2"), F.lit(0.0))))
            .withColumn("log_land", F.log1p(land))
            .withColumn("type_v2", F.coalesce(F.col("building_type"), F.lit("Drugo"))))


def _fill_rooms(df: DataFrame, groups: DataFrame, global_median) -> DataFrame:
    out = df.join(groups, "type_v2", "left")
    return out.withColumn("rooms_n", F.coalesce("rooms_n", "_room_med", F.lit(global_median))).drop("_room_med")


class ProfileFeaturesModel(Model):
    """Fitted pipeline stage: adds a profile's feature columns and ``features`` vector."""

    def __init__(self, fitted: FeatureModel | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)


class ProfileFeatures(Estimator):
    """Pipeline stage that fits a profile's encoders, medians and indices on its input."""

    def __init__(self, profile: str = "models", as_of_year: int = 2026):
        super().__init__()
        self.profile, self.as_of_year = profile, as_of_year

    def _fit(self, dataset: DataFrame) -> ProfileFeaturesModel:
        return ProfileFeaturesModel(FeatureModel.fit(dataset, self.profile, self.as_of_year))
