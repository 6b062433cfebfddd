"""Quarterly house-price index series: cleaning, latest correction, rolling growth.

The index table is a fixed reference (départements x two types x quarters); the jobs
are small self-joins keyed by series and quarter number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import DEFAULT, Settings
from .inputs import table

TYPES = ["appartement", "maison"]


def quarter_index(periode) -> F.Column:
    """'YYYY-Qn' -> year * 4 + quarter - 1 (consecutive integers across years)."""
    y = F.substring(periode, 1, 4).try_cast("int")
    q = F.regexp_extract(periode, r"Q(\d)$", 1).try_cast("int")
    return (y * 4 + q - 1).cast("int")


def clean_series(obs: DataFrame) -> DataFrame:
    """One row per requested (dep, type, quarter), falling back to the other type."""
    v = F.trim(F.col("obs_value")).try_cast("double")
    parsed = obs.select("dep", "type_bien", "periode", v.alias("valeur")).where(F.col("valeur").isNotNull())
    have = obs.select("dep", "type_bien").distinct().withColumn("_has", F.lit(True))
    req = obs.select("dep").distinct().select("dep", F.explode(F.array(*[F.lit(t) for t in TYPES])).alias("type_bien"))
    other = F.when(F.col("type_bien") == "maison", "appartement").otherwise("maison")
    src = (req.join(have, ["dep", "type_bien"], "left")
           .select("dep", "type_bien",
                   F.when(F.col("_has"), F.col("type_bien")).otherwise(other).alias("source_type")))
    j = src.join(parsed.withColumnRenamed("type_bien", "source_type"), ["dep", "source_type"])
    return j.select("dep", "type_bien", "periode", quarter_index("periode").alias("q_index"), "valeur",
                    "source_type")


def index_series_clean(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Ordered quarterly index series per département and type."""
    return clean_series(table(spark, base_dir, "index_obs"))


def own_series(spark, base_dir):
    return clean_series(table(spark, base_dir, "index_obs")).where(F.col("source_type") == F.col("type_bien"))


def quarter_label(periode) -> F.Column:
    return F.regexp_replace(periode, "Q", "T")


def peak_to_trough_correction(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Annualised rate from the 2021-2022 peak quarter to the lowest quarter after it."""
    ser = own_series(spark, base_dir)
    keys = ser.select("dep", "type_bien").distinct()
    yr = F.substring("periode", 1, 4)
    peak = ser.where(yr.isin("2021", "2022")).groupBy("dep", "type_bien").agg(
        F.max_by(F.struct("q_index", "periode", "valeur"), F.struct(F.col("valeur"), -F.col("q_index"))).alias("p"))
    after = ser.join(peak, ["dep", "type_bien"]).where(F.col("q_index") >= F.col("p.q_index"))
    trough = after.groupBy("dep", "type_bien").agg(
        F.first("p").alias("p"),
        F.min_by(F.struct("q_index", "periode", "valeur"), F.struct("valeur", "q_index")).alias("t"))
    ok = F.col("t.q_index") != F.col("p.q_index")
    rate = F.round(F.pow(F.col("t.valeur") / F.col("p.valeur"),
                         F.lit(4.0) / (F.col("t.q_index") - F.col("p.q_index"))) - 1, 4)
    res = trough.select("dep", "type_bien", F.when(ok, rate).alias("taux"),
                        F.when(ok, quarter_label(F.col("p.periode"))).alias("de"),
                        F.when(ok, quarter_label(F.col("t.periode"))).alias("a"),
                        F.when(ok, F.col("p.valeur")).alias("indice_de"),
                        F.when(ok, F.col("t.valeur")).alias("indice_a"))
    return keys.join(res, ["dep", "type_bien"], "left")


def rolling_horizon_growth(spark, base_dir: str, s: Settings = DEFAULT, horizons=(5, 10, 15),
                           threshold: float = 0.0) -> DataFrame:
    """Annualised growth over every k-year window of each series, with worst and best."""
    ser = own_series(spark, base_dir).select("dep", "type_bien", "periode", "q_index", "valeur")
    starts = ser.select("dep", "type_bien", F.col("periode").alias("start"), "q_index",
                        F.col("valeur").alias("v0"),
                        F.explode(F.array(*[F.lit(k) for k in horizons])).alias("k"))
    ends = ser.select("dep", "type_bien", F.col("q_index").alias("q_end"), F.col("valeur").alias("v1"))
    w = starts.join(ends, (starts.dep == ends.dep) & (starts.type_bien == ends.type_bien)
                    & (ends.q_end == starts.q_index + 4 * starts.k)).select(
        starts.dep, starts.type_bien, "k", "start", "q_index",
        (F.pow(F.col("v1") / F.col("v0"), F.lit(1.0) / F.col("k")) - 1).alias("g"))
    since = F.substring("start", 1, 4).try_cast("int") >= 2010
    a = w.groupBy("dep", "type_bien", "k").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.avg((F.col("g") >= threshold).cast("double")).alias("share_ge"),
        F.count_if(since).alias("_n_since"),
        F.avg(F.when(since, (F.col("g") >= threshold).cast("double"))).alias("_share_since"),
        F.min_by(F.struct("g", "start"), F.struct("g", "q_index")).alias("worst"),
        F.max_by(F.struct("g", "start"), F.struct("g", "q_index")).alias("best"))
    return a.select("dep", "type_bien", F.col("k").cast("int").alias("k"), "n_windows", "share_ge",
                    F.when(F.col("_n_since") >= 12, F.col("_share_since")).alias("share_ge_since_2010"),
                    F.col("worst.g").alias("worst_g"), F.col("worst.start").alias("worst_start"),
                    F.col("best.g").alias("best_g"), F.col("best.start").alias("best_start"))
