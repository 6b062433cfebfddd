"""Whole gold job: one enriched, ML-ready row per clean sale.

Market features, building index and resale match, certificate, census-tract and
building-register columns are attached with left joins to the gold sales; the schema
never varies (an absent source gives typed NULL columns). The table is written as
ZSTD Parquet partitioned by year, with a JSON run summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import plain_text
from ..settings import DEFAULT, Settings
from ..sources.tables import table_or_empty
from . import certificates as C
from . import gold as G
from . import register as R
from . import tracts as T
from .inputs import _memo, gold_market, silver_sales, silver_steps

GOLD_COLUMNS = [
    # keys and time
    "id_mutation", "date_mutation", "annee", "mois", "trimestre", "mois_index", "nature_mutation", "est_vefa",
    # place
    "code_departement", "code_commune", "nom_commune", "code_postal", "ville", "arrondissement", "latitude",
    "longitude", "adresse_numero", "adresse_suffixe", "adresse_nom_voie", "id_parcelle", "lot1_numero",
    # dwelling
    "type_local", "code_type_local", "surface_bati", "nb_pieces", "surface_terrain", "surface_moyenne_piece",
    "nb_parcelles", "a_terrain",
    # price and market
    "valeur_fonciere", "prix_m2", "prix_m2_median_commune_12m", "prix_m2_median_dept_12m",
    "prix_m2_median_local_12m", "prix_m2_reference_12m", "nb_ventes_commune_12m", "nb_ventes_dept_12m",
    "source_reference_prix", "prix_m2_immeuble_indexe", "prix_m2_precedent_indexe", "nb_ventes_immeuble",
    "mois_depuis_vente_precedente",
    # energy certificate
    "dpe_classe", "periode_construction", "dpe_ges", "dpe_qualite_appariement", "dpe_type_chauffage",
    "annee_construction", "dpe_nb_candidats", "zone_nb_dpe", "dpe_ecart_surface", "zone_part_dpe_fg",
    "dpe_deperdition_enveloppe_m2", "dpe_date",
    # census tract
    "code_iris", "revenu_median_iris", "part_logements_collectifs_iris", "part_proprietaires_iris",
    "iris_nb_menages",
    # building register
    "bdnb_nb_niveaux", "bdnb_annee_construction", "bdnb_nb_logements", "bdnb_qpv", "bdnb_hauteur_max",
    "bdnb_distance_monument", "bdnb_part_logement_social", "bdnb_mat_mur",
]


def assemble_gold(market: DataFrame, certificates: DataFrame, shapes: DataFrame, income: DataFrame,
                  housing: DataFrame, links: DataFrame, groups: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    g = G.same_building_index(market, s)
    resale = G.resale_match(market, s).drop("id_mutation_precedente")
    g = g.join(resale, "id_mutation", "left")
    g = C.certificate_columns(g, certificates, s)
    g = T.attach_tracts(g, shapes).drop("x_l93", "y_l93")
    g = g.join(T.tract_stats(income, housing, s), "code_iris", "left")
    g = g.join(R.parcel_rollup(links, groups), "id_parcelle", "left")
    return g.select(*GOLD_COLUMNS)


def gold_full(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """The whole gold table (materialised once per application and input folder).

    Only ``deed_lines`` must exist; the columns of an absent source are NULL.
    """
    def build():
        sources = ["tract_shapes", "tract_income", "tract_housing", "bldg_links", "bldg_groups"]
        return assemble_gold(gold_market(spark, base_dir, s), C.parsed_certificates(spark, base_dir, s), *[table_or_empty(spark, base_dir, name) for name in sources], s)

    return _memo(spark, "gold_full", base_dir, s, build)


def build_gold_sales(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One enriched row per clean sale (market, building, certificate, tract, register)."""
    return gold_full(spark, base_dir, s)


def write_gold(spark, base_dir: str, out_dir: str, s: Settings = DEFAULT) -> dict:
    """Write gold partitioned by year (ZSTD) and its run summary as JSON."""
    out = out_dir.rstrip("/")
    g = gold_full(spark, base_dir, s)
    # a year's rows are spread over several tasks by their sale
    (g.repartition("annee", F.pmod(F.xxhash64("id_mutation"), F.lit(8))).write.mode("overwrite").option("compression", "zstd")
     .partitionBy("annee").parquet(f"{out}/gold"))
    summary = G.gold_run_summary(silver_sales(spark, base_dir, s), gold_market(spark, base_dir, s), s)
    summary.coalesce(1).write.mode("overwrite").json(f"{out}/gold_run_summary")
    return summary.first().asDict()


def gold_run_summary(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Counts at each gate of the gold build."""
    return G.gold_run_summary(silver_sales(spark, base_dir, s), gold_market(spark, base_dir, s), s)


def raw_line_trace(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Raw lines (as text) of the sales rejected by the geographic coherence check."""
    from ..sources.tables import deed_lines
    from . import silver as S

    lines = deed_lines(spark, base_dir)
    st = silver_steps(spark, base_dir, s)
    rejected = st.located.join(st.coherent.select("id_mutation"), "id_mutation", "left_anti").select(
        "id_mutation", F.when(~S.in_bounds(s), "hors_bornes").otherwise("hors_departement").alias("rejet"))
    text = lines.select("id_mutation", "source_file", "code_commune",
                        *[plain_text(c).alias(c) for c in ("longitude", "latitude", "valeur_fonciere")])
    return text.join(rejected, "id_mutation")
