"""Building register: attributes of building groups rolled up per cadastral parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div, try_double, try_int
from ..functions.stats import most_frequent
from ..settings import DEFAULT, Settings
from .inputs import gold_sales, table


def parcel_rollup(links: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per parcel with at least one linked building group."""
    g = groups.select(
        "batiment_groupe_id",
        try_int("nb_niveau").alias("nb_niveau"),
        try_double("max_hauteur").alias("max_hauteur"),
        try_int("annee_construction").alias("annee"),
        try_int("nb_log").alias("nb_log"),
        F.col("mat_mur_txt"),
        try_double("distance_batiment_historique_plus_proche").alias("dist"),
        try_int("nb_log_rpls").alias("rpls"),
        F.col("quartier_prioritaire"))
    j = links.select("batiment_groupe_id", "parcelle_id").distinct().join(g, "batiment_groupe_id", "left")
    a = j.groupBy(F.col("parcelle_id").alias("id_parcelle")).agg(
        F.max("nb_niveau").cast("int").alias("bdnb_nb_niveaux"),
        F.max("max_hauteur").alias("bdnb_hauteur_max"),
        F.min(F.when(F.col("annee").between(1500, 2026), F.col("annee"))).cast("int").alias("bdnb_annee_construction"),
        F.sum("nb_log").cast("int").alias("bdnb_nb_logements"),
        most_frequent(F.when(F.col("mat_mur_txt") != "INDETERMINE", F.col("mat_mur_txt"))).alias("bdnb_mat_mur"),
        F.min("dist").alias("bdnb_distance_monument"),
        F.coalesce(F.sum("rpls"), F.lit(0)).alias("_rpls"),
        F.max(F.col("quartier_prioritaire").cast("int")).alias("_qpv"))
    return a.select(
        "id_parcelle", "bdnb_nb_niveaux", "bdnb_hauteur_max", "bdnb_annee_construction", "bdnb_nb_logements",
        "bdnb_mat_mur", "bdnb_distance_monument",
        F.least(F.lit(1.0), safe_div(F.col("_rpls").cast("double"), F.col("bdnb_nb_logements")))
        .alias("bdnb_part_logement_social"),
        F.coalesce(F.col("_qpv"), F.lit(0)).cast("int").alias("bdnb_qpv"))


def register_parcel_rollup(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Building-register attributes rolled up per cadastral parcel."""
    return parcel_rollup(table(spark, base_dir, "bldg_links"), table(spark, base_dir, "bldg_groups"))


def register_attach_coverage(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Share of clean sales whose parcel has register attributes, per département and overall."""
    g = gold_sales(spark, base_dir, s)
    r = register_parcel_rollup(spark, base_dir, s).select("id_parcelle", F.lit(1).alias("_hit"))
    j = g.join(r, "id_parcelle", "left")
    a = j.rollup("code_departement").agg(F.count(F.lit(1)).alias("n_sales"),
                                         F.count("_hit").alias("n_attached"),
                                         F.grouping("code_departement").alias("_g"))
    return a.select(F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("code_departement"))
                    .alias("code_departement"), "n_sales", "n_attached",
                    (F.col("n_attached") / F.col("n_sales")).alias("share"))


# Register extracts delivered as one ';' CSV per attribute family, per département folder.
REGISTER_EXTRACTS = {
    "links": "rel_batiment_groupe_parcelle",
    "ffo": "batiment_groupe_ffo_bat",
    "topo": "batiment_groupe_bdtopo_bat",
    "monuments": "batiment_groupe_merimee",
    "social": "batiment_groupe_rpls",
    "priority": "batiment_groupe_qpv",
}


def register_tables_from_extracts(spark, extract_root: str) -> tuple[DataFrame, DataFrame]:
    """(links, groups) built from the register's CSV extracts under ``extract_root/<dep>/``.

    Each family is read across all département folders in one scan and reduced to one
    row per building group before the left joins, so a group listed twice never
    multiplies the others.
    """
    from ..sources.tables import read_semicolon_text

    def read(name):
        return read_semicolon_text(spark, f"{extract_root.rstrip('/')}/*/{REGISTER_EXTRACTS[name]}.csv")

    links = read("links").select("batiment_groupe_id", "parcelle_id").distinct()
    key = "batiment_groupe_id"
    ffo = read("ffo").groupBy(key).agg(*[F.max(c).alias(c) for c in
                                         ("nb_niveau", "annee_construction", "nb_log", "mat_mur_txt")])
    topo = read("topo").groupBy(key).agg(F.max("max_hauteur").alias("max_hauteur"))
    mon = read("monuments").groupBy(key).agg(F.min("distance_batiment_historique_plus_proche")
                                             .alias("distance_batiment_historique_plus_proche"))
    soc = read("social").groupBy(key).agg(F.max("nb_log").alias("nb_log_rpls"))
    qpv = read("priority").select(key).distinct().withColumn("quartier_prioritaire", F.lit(True))
    groups = (links.select(key).distinct()
              .join(ffo, key, "left").join(topo, key, "left").join(mon, key, "left")
              .join(soc, key, "left").join(qpv, key, "left")
              .withColumn("quartier_prioritaire", F.coalesce("quartier_prioritaire", F.lit(False))))
    return links, groups
