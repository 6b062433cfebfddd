"""Gold features: one ML-ready row per clean sale with leak-free market context.

* ``outlier_filter``: price per m², calendar, absolute bounds and relative outliers
  against the commune (else département) median.
* ``trailing_features``: for a sale of month m, the median of the monthly medians of
  months m-12..m-1 of its commune, département and ~1 km cell. Sales are first folded
  into a monthly panel (zone x type x month), then a RANGE window runs over that panel:
  its partitions hold at most one row per month, whatever the number of sales.
* ``same_building_index``: median of earlier price/reference ratios in the same parcel
  and type over 24 months. Instead of a self-join (quadratic in a large condominium)
  each earlier sale is copied to those of the next 24 months in which the building has a
  sale, and aggregated per (parcel, type, month), which spreads a hot parcel over its months.
* ``resale_match``: latest earlier sale of the same dwelling (parcel, type and lot),
  an as-of match by equi-join on the dwelling key and ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import month_index, round_half_up, safe_div
from ..operators.quantiles import exact_quantiles
from ..settings import DEFAULT, NATURE_NEW_BUILD, TYPE_HOUSE, Settings


def price_calendar(silver: DataFrame) -> DataFrame:
    return silver.withColumns({
        "prix_m2": safe_div("valeur_fonciere", "surface_bati"),
        "annee": F.year("date_mutation"),
        "mois": F.month("date_mutation"),
        "trimestre": F.quarter("date_mutation"),
    }).withColumn("mois_index", month_index("annee", "mois"))


def bounded(priced: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return priced.where(F.col("prix_m2").between(*s.prix_m2_bounds))


def zone_reference(bounded_df: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Whole-history medians: commune x type (n >= 20) else département x type.

    Both zones can be hot (one commune holds a tenth of the sales, a département a
    third), so the medians come from the distributed exact quantile operator.
    """
    commune = exact_quantiles(bounded_df, ["code_commune", "code_type_local"], "prix_m2", {"_med_commune": 0.5},
                              count_col="_n_commune")
    dept = exact_quantiles(bounded_df, ["code_departement", "code_type_local"], "prix_m2", {"_med_dept": 0.5})
    return commune, dept


def outlier_filter(silver: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Silver rows kept by the absolute and relative price-per-m² rules."""
    b = bounded(price_calendar(silver), s)
    commune, dept = zone_reference(b, s)
    lo, hi = s.outlier_ratio
    # The département table has at most (départements x 2 types) rows.
    j = (b.join(commune, ["code_commune", "code_type_local"], "left")
         .join(F.broadcast(dept), ["code_departement", "code_type_local"], "left")
         .withColumn("mediane_reference",
                     F.when(F.col("_n_commune") >= s.min_zone_sales_for_median, F.col("_med_commune"))
                     .otherwise(F.col("_med_dept"))))
    ratio = F.col("prix_m2") / F.col("mediane_reference")
    return (j.where(F.col("mediane_reference").isNull() | ratio.between(lo, hi))
            .drop("_med_commune", "_n_commune", "_med_dept"))


OUTLIER_FILTER_COLUMNS = ["id_mutation", "code_commune", "code_departement", "code_type_local",
                          "annee", "mois", "trimestre", "mois_index", "prix_m2", "mediane_reference"]


def monthly_panel(gold: DataFrame, zone_cols: list[str], value: str = "prix_m2") -> DataFrame:
    """Median and count of ``value`` per zone x type x month."""
    return exact_quantiles(gold, [*zone_cols, "code_type_local", "mois_index"], value, {"med": 0.5},
                           count_col="n")


def trailing_panel(panel: DataFrame, zone_cols: list[str], months: int = 12) -> DataFrame:
    """Per panel row: median of monthly medians and sum of counts over [m-months, m-1]."""
    w = (Window.partitionBy(*zone_cols, "code_type_local").orderBy("mois_index")
         .rangeBetween(-months, -1))
    return panel.select(
        *zone_cols, "code_type_local", "mois_index",
        F.percentile("med", F.lit(0.5)).over(w).alias("trail_med"),
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint").alias("trail_n"),
    )


def with_cells(gold: DataFrame) -> DataFrame:
    """~1 km cells: coordinates rounded half away from zero to 2 decimals (as written)."""
    return gold.withColumns({"cell_lat": round_half_up("latitude", 2), "cell_lon": round_half_up("longitude", 2)})


def trailing_features(gold: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add the commune, département and cell trailing 12-month features to ``gold``."""
    m = s.trailing_months
    g = with_cells(gold)
    out = g
    for zone, med_name, n_name in (
        (["code_commune"], "prix_m2_median_commune_12m", "nb_ventes_commune_12m"),
        (["code_departement"], "prix_m2_median_dept_12m", "nb_ventes_dept_12m"),
        (["cell_lat", "cell_lon"], "prix_m2_median_local_12m", None),
    ):
        t = trailing_panel(monthly_panel(g, zone), zone, m)
        cols = [*zone, "code_type_local", "mois_index", F.col("trail_med").alias(med_name)]
        if n_name:
            cols.append(F.col("trail_n").alias(n_name))
        out = out.join(t.select(*cols), [*zone, "code_type_local", "mois_index"], "left")
    return out.drop("cell_lat", "cell_lon")


TRAILING_COLUMNS = ["id_mutation", "prix_m2_median_commune_12m", "nb_ventes_commune_12m",
                    "prix_m2_median_dept_12m", "nb_ventes_dept_12m", "prix_m2_median_local_12m"]


def district(code_commune, nom_commune):
    code = F.col(code_commune).try_cast("int")
    last2 = code % 100
    arr = (F.when(code.between(75101, 75120) | code.between(13201, 13216), last2)
           .when(code.between(69381, 69389), last2 - 80))
    ville = (F.when(code.between(75101, 75120), F.lit("Paris"))
             .when(code.between(13201, 13216), F.lit("Marseille"))
             .when(code.between(69381, 69389), F.lit("Lyon"))
             .otherwise(F.col(nom_commune)))
    return arr.cast("int"), ville


def reference_price(gold_trailing: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Reference price with commune-or-département fallback, district and flag columns."""
    use_commune = F.col("nb_ventes_commune_12m") >= s.min_commune_sales_reference
    arr, ville = district("code_commune", "nom_commune")
    return gold_trailing.withColumns({
        "prix_m2_reference_12m": F.when(use_commune, F.col("prix_m2_median_commune_12m"))
        .otherwise(F.col("prix_m2_median_dept_12m")),
        "source_reference_prix": F.when(use_commune, F.lit("commune")).otherwise(F.lit("departement")),
        "arrondissement": arr,
        "ville": ville,
        "est_vefa": F.col("nature_mutation") == NATURE_NEW_BUILD,
        "surface_moyenne_piece": safe_div("surface_bati", "nb_pieces"),
        "a_terrain": F.coalesce(F.col("surface_terrain") > 0, F.lit(False)),
    })


REFERENCE_COLUMNS = ["id_mutation", "prix_m2_reference_12m", "source_reference_prix",
                     "arrondissement", "ville", "est_vefa", "surface_moyenne_piece", "a_terrain"]


def same_building_index(gold_ref: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """nb_ventes_immeuble and prix_m2_immeuble_indexe for every gold sale."""
    w = s.building_window_months
    building = ["id_parcelle", "code_type_local"]
    asking = gold_ref.groupBy(*building).agg(F.collect_set("mois_index").alias("_months"))  # a building has few months
    informs = (gold_ref.where(F.col("id_parcelle").isNotNull() & (F.col("prix_m2_reference_12m") > 0))
               .select(*building, "mois_index", (F.col("prix_m2") / F.col("prix_m2_reference_12m")).alias("ratio"))
               .join(asking, building)
               .select(*building, "ratio", F.explode(F.filter("_months", lambda m: m.between(
                   F.col("mois_index") + 1, F.col("mois_index") + w))).alias("mois_index")))
    per_month = exact_quantiles(informs, ["id_parcelle", "code_type_local", "mois_index"], "ratio",
                                {"_ratio_med": 0.5}, count_col="_n")
    j = gold_ref.join(per_month, ["id_parcelle", "code_type_local", "mois_index"], "left")
    return j.withColumns({
        "nb_ventes_immeuble": F.coalesce(F.col("_n"), F.lit(0)).cast("bigint"),
        "prix_m2_immeuble_indexe": F.col("_ratio_med") * F.col("prix_m2_reference_12m"),
    }).drop("_ratio_med", "_n")


def _dwelling_key():
    """Same dwelling: equal lot, or a house whose lot is empty on both sides."""
    return F.coalesce(F.col("lot1_numero"),
                      F.when(F.col("code_type_local") == TYPE_HOUSE, F.lit("\u0000no-lot")))


def resale_match(gold_ref: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Previous sale of the same dwelling, indexed to the current reference price."""
    tol = s.resale_surface_tolerance
    base = gold_ref.where(F.col("id_parcelle").isNotNull()).withColumn("_lot", _dwelling_key())
    g = base.select("id_mutation", "id_parcelle", "code_type_local", "_lot", "mois_index",
                    "surface_bati", "prix_m2_reference_12m")
    h = base.where(F.col("prix_m2_reference_12m") > 0).select(
        F.col("id_parcelle").alias("h_parcelle"), F.col("code_type_local").alias("h_type"),
        F.col("_lot").alias("h_lot"), F.col("id_mutation").alias("h_id"),
        F.col("mois_index").alias("h_mois"), F.col("surface_bati").alias("h_surface"),
        (F.col("prix_m2") / F.col("prix_m2_reference_12m")).alias("h_ratio"))
    pairs = g.join(h, (g.id_parcelle == h.h_parcelle) & (g.code_type_local == h.h_type)
                   & (g._lot == h.h_lot) & (h.h_mois < g.mois_index)
                   & (F.abs(h.h_surface - g.surface_bati) <= tol * g.surface_bati))
    best = pairs.groupBy("id_mutation").agg(
        F.max_by(F.struct("h_id", "h_mois", "h_ratio"), F.struct("h_mois", "h_id")).alias("b"),
        F.first("mois_index").alias("_m"), F.first("prix_m2_reference_12m").alias("_ref"))
    return best.select(
        "id_mutation",
        F.col("b.h_id").alias("id_mutation_precedente"),
        (F.col("b.h_ratio") * F.col("_ref")).alias("prix_m2_precedent_indexe"),
        (F.col("_m") - F.col("b.h_mois")).cast("bigint").alias("mois_depuis_vente_precedente"),
    )


def gold_market(silver: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Outlier-filtered sales with trailing features and reference price."""
    return reference_price(trailing_features(outlier_filter(silver, s), s), s)


def gold_run_summary(silver: DataFrame, gold_ref: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Counts at each gate of the gold build and rows without a reference price."""
    entry = price_calendar(silver).select(
        F.lit(1).alias("e"), F.col("prix_m2").between(*s.prix_m2_bounds).cast("int").alias("b"),
        F.lit(0).alias("f"), F.lit(0).alias("nr"))
    final = gold_ref.select(
        F.lit(0).alias("e"), F.lit(0).alias("b"), F.lit(1).alias("f"),
        F.col("prix_m2_reference_12m").isNull().cast("int").alias("nr"))
    agg = entry.unionByName(final).agg(
        F.sum("e").cast("bigint").alias("n_entree"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("n_apres_bornes"),
        F.sum("f").cast("bigint").alias("n_final"),
        F.sum("nr").cast("bigint").alias("n_sans_reference"))
    return agg.select(
        "n_entree", "n_apres_bornes", F.col("n_final").alias("n_apres_outliers"), "n_final",
        "n_sans_reference", safe_div("n_sans_reference", "n_final").alias("part_sans_reference"))


# ---------------------------------------------------------------- jobs over a table folder

def _inputs():
    from . import inputs

    return inputs


def gold_price_outlier_filter(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Price per m², calendar columns, absolute and relative outlier removal."""
    return _inputs().gold_sales(spark, base_dir, s).select(*OUTLIER_FILTER_COLUMNS)


def monthly_zone_panel(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Monthly median price per m² and sale count by commune and type."""
    return monthly_panel(_inputs().gold_sales(spark, base_dir, s), ["code_commune"])


def trailing_market_features(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Leak-free trailing 12-month medians (commune, département, cell) per sale."""
    return _inputs().gold_market(spark, base_dir, s).select(*TRAILING_COLUMNS)


def reference_price_with_fallback(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Reference price per m² with fallback, district, city and flag columns."""
    return _inputs().gold_market(spark, base_dir, s).select(*REFERENCE_COLUMNS)


def same_building_index_job(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Indexed price per m² from earlier sales of the same building and type."""
    return same_building_index(_inputs().gold_market(spark, base_dir, s), s).select(
        "id_mutation", "nb_ventes_immeuble", "prix_m2_immeuble_indexe")


def resale_asof_match(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Previous sale of the same dwelling, indexed to today's market."""
    return resale_match(_inputs().gold_market(spark, base_dir, s), s)


def gold_run_summary_job(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One-row summary of the gold gates."""
    i = _inputs()
    return gold_run_summary(i.silver_sales(spark, base_dir, s), i.gold_market(spark, base_dir, s), s)
