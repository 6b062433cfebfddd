"""Analytics of the estimate history: per-property evolution, simulations, recent lists.

The history is keyed by user; a very active user is a hot key, so every per-user
result is a partial aggregate (``min_by``/``max_by``) or a partial group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import top_n_per_group
from ..settings import DEFAULT, Settings
from .inputs import table

RESULT_SCHEMA = T.StructType([
    T.StructField("prix_estime", T.DoubleType()), T.StructField("prix_m2", T.DoubleType()),
    T.StructField("fourchette_basse", T.DoubleType()), T.StructField("fourchette_haute", T.DoubleType()),
    T.StructField("fiabilite", T.StringType()), T.StructField("version_modele", T.StringType()),
    T.StructField("mois_marche", T.StringType()), T.StructField("nb_comparables", T.LongType()),
])
SIMULATIONS_SCHEMA = T.MapType(T.StringType(), T.StructType([
    T.StructField("date", T.StringType()), T.StructField("valeur", T.DoubleType())]))


def estimates(spark, base_dir: str) -> DataFrame:
    """Estimate history, one row per id (stored copies are identical)."""
    est = table(spark, base_dir, "estimates").dropDuplicates(["id"])
    return est.withColumn("created_at", F.col("created_at").cast("timestamp"))  # stored as UTC wall clock


def property_key() -> F.Column:
    return F.concat_ws("|", F.lower(F.trim(F.col("commune"))), F.lower(F.col("property_type")),
                       F.col("area_m2").cast("string"), F.coalesce(F.col("rooms").cast("string"), F.lit("")))


def evolution(est: DataFrame) -> DataFrame:
    e = est.withColumns({"property_key": property_key(),
                         "_res": F.from_json("resultat", RESULT_SCHEMA, {"mode": "PERMISSIVE"})})
    snap = F.struct("id", "estimated_price", "dpe_classe", "annee_construction",
                    F.col("_res.version_modele").alias("version"), F.col("_res.mois_marche").alias("mois"))
    order = F.struct("created_at", "id")
    a = e.groupBy("user_id", "property_key").agg(
        F.count(F.lit(1)).alias("n_estimates"), F.min_by(snap, order).alias("f"), F.max_by(snap, order).alias("l"))
    f, l_ = F.col("f"), F.col("l")
    multi = F.col("n_estimates") > 1
    cause = (F.when(~multi, F.lit(None))
             .when(~f["dpe_classe"].eqNullSafe(l_["dpe_classe"])
                   | ~f["annee_construction"].eqNullSafe(l_["annee_construction"]), "saisie")
             .when(~f["version"].eqNullSafe(l_["version"]), "modele")
             .when(~f["mois"].eqNullSafe(l_["mois"]), "marche")
             .otherwise("recalcul"))
    evo = F.when(multi & (f["estimated_price"] != 0),
                 100 * (l_["estimated_price"] - f["estimated_price"]) / f["estimated_price"])
    return a.select("user_id", "property_key", "n_estimates", f["id"].alias("first_id"), l_["id"].alias("last_id"),
                    f["estimated_price"].alias("first_price"), l_["estimated_price"].alias("last_price"),
                    evo.alias("evolution_pct"), cause.alias("cause"))


def estimate_history_evolution(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """First and last estimate of each user's property, change and its cause."""
    return evolution(estimates(spark, base_dir))


def latest_simulations(est: DataFrame) -> DataFrame:
    e = est.withColumn("property_key", property_key()).withColumn(
        "_sims", F.from_json("simulations", SIMULATIONS_SCHEMA, {"mode": "PERMISSIVE"}))
    x = e.select("user_id", "property_key", "id", F.explode("_sims").alias("kind", "sim"))
    ts = F.try_to_timestamp(F.col("sim.date"))
    a = x.groupBy("user_id", "property_key", "kind").agg(
        F.max_by(F.struct(ts.alias("sim_date"), F.col("sim.valeur").alias("valeur"), F.col("id").alias("source_id")),
                 F.struct(ts, F.col("id"))).alias("b"))
    return a.select("user_id", "property_key", "kind", "b.sim_date", "b.valeur", "b.source_id")


def latest_simulation_by_kind(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Latest simulation of each kind across a property's estimates."""
    return latest_simulations(estimates(spark, base_dir))


def recent_estimates_per_user(spark, base_dir: str, s: Settings = DEFAULT, n: int = 50) -> DataFrame:
    """Most recent n estimates of every user."""
    est = estimates(spark, base_dir)
    top = top_n_per_group(est, ["user_id"], [F.desc("created_at"), F.desc("id")], n)
    return top.select("user_id", "rank", "id", "created_at", "commune", "estimated_price")
