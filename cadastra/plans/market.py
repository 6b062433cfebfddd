"""Market statistics served to users: sectors, price map, monthly trends and rankings.

Everything groups gold sales by zone; conditional statistics (last year versus all
years) are computed side by side in the same aggregate and chosen afterwards, so each
statistic costs one shuffle. Series operations (moving average, lag) run on the
already aggregated monthly series, whose partitions hold one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..functions.stats import most_frequent
from ..functions.text import commune_key
from ..operators.quantiles import exact_quantiles
from ..operators.ranking import top_n_per_group
from ..settings import DEFAULT, Settings
from .inputs import gold_market, table

SEGMENTS = ("tous", "ancien", "neuf")


def last_year(gold: DataFrame) -> int:
    """Latest sale year present in gold (a single number brought to the driver)."""
    return gold.agg(F.max("annee")).first()[0]


def _segments() -> Column:
    return F.array(F.lit("tous"), F.when(F.col("est_vefa"), F.lit("neuf")).otherwise(F.lit("ancien")))


# --------------------------------------------------------------- sectors

def sector_table(gold: DataFrame, s: Settings = DEFAULT, year: int | None = None) -> DataFrame:
    """Per commune x type statistics of existing homes, with yearly medians and counts."""
    year = year if year is not None else last_year(gold)
    old = gold.where(~F.col("est_vefa"))
    probs = {"m": 0.5, "p10": 0.1, "p90": 0.9}
    keys = ["code_commune", "code_type_local"]
    per_year = exact_quantiles(old, keys + ["annee"], "prix_m2", probs, count_col="n").select(
        *keys, "annee", "n", F.array("m", "p10", "p90").alias("q"))
    yearly = per_year.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("annee", F.struct("n", "q")))).alias("by_year"))
    whole = old.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_total"), most_frequent("nom_commune").alias("nom_secteur"),
        F.min("code_departement").alias("code_departement")).join(
        exact_quantiles(old, keys, "prix_m2", probs).select(*keys, F.array("m", "p10", "p90").alias("q_all")), keys)
    j = whole.join(yearly, keys)
    ly = F.element_at(F.col("by_year"), F.lit(year))
    use_last = F.coalesce(ly["n"] >= 10, F.lit(False))
    q = F.when(use_last, ly["q"]).otherwise(F.col("q_all"))
    years = F.array(*[F.lit(y) for y in s.vintages])
    return j.select(
        "code_commune", "code_type_local", "nom_secteur",
        F.when(use_last, "derniere_annee").otherwise("toutes").alias("periode"),
        q[0].alias("median"), q[1].alias("p10"), q[2].alias("p90"), "n_total",
        F.transform(years, lambda y: F.element_at(F.col("by_year"), y)["q"][0]).alias("medianes_annuelles"),
        F.transform(years, lambda y: F.coalesce(F.element_at(F.col("by_year"), y)["n"], F.lit(0)))
        .alias("volumes_annuels"),
        "code_departement",
    )


SECTOR_COLUMNS = ["code_commune", "code_type_local", "nom_secteur", "periode", "median", "p10", "p90",
                  "n_total", "medianes_annuelles", "volumes_annuels"]


def sector_statistics(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per commune and type market statistics of existing homes with yearly medians."""
    return sector_table(gold_market(spark, base_dir, s), s).select(*SECTOR_COLUMNS)


def _first_last(sectors: DataFrame, s: Settings, min_years: int = 2) -> DataFrame:
    """Earliest and latest years with a yearly median, and those medians."""
    pairs = F.filter(F.arrays_zip(F.array(*[F.lit(y) for y in s.vintages]).alias("y"),
                                  F.col("medianes_annuelles").alias("m")), lambda e: e["m"].isNotNull())
    first, last = F.try_element_at("_pairs", F.lit(1)), F.try_element_at("_pairs", F.lit(-1))
    return sectors.withColumn("_pairs", pairs).where(F.size("_pairs") >= min_years).withColumns({
        "first_year": first["y"], "m_first": first["m"], "last_year": last["y"], "m_last": last["m"],
    }).drop("_pairs")


def sector_annual_trend(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Annualised trend between the first and last yearly median of each sector."""
    fl = _first_last(sector_table(gold_market(spark, base_dir, s), s), s)
    return fl.select("code_commune", "code_type_local", F.col("first_year").cast("int"),
                     F.col("last_year").cast("int"),
                     (F.pow(F.col("m_last") / F.col("m_first"),
                            F.lit(1.0) / (F.col("last_year") - F.col("first_year"))) - 1).alias("trend"))


def sector_resilience(spark, base_dir: str, s: Settings = DEFAULT, k_all: int = 25,
                      k_dep: int = 15) -> DataFrame:
    """Growth first->last yearly median of the largest sectors, overall and per département."""
    fl = _first_last(sector_table(gold_market(spark, base_dir, s), s), s).withColumn(
        "growth", F.col("m_last") / F.col("m_first") - 1)
    order = [F.desc("n_total"), F.col("code_commune"), F.col("code_type_local")]
    overall = top_n_per_group(fl.withColumn("scope", F.lit("ALL")), ["scope"], order, k_all)
    per_dep = top_n_per_group(fl.withColumn("scope", F.col("code_departement")), ["scope"], order, k_dep)
    cols = ["scope", "rank", "code_commune", "code_type_local", "n_total", "growth"]
    return overall.select(*cols).unionByName(per_dep.select(*cols))


def rent_reference(rents: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Reference rents of the region keyed by commune and dwelling type."""
    from ..functions.numeric import comma_decimal

    nb = F.trim(F.col("nbobs_com"))
    return (rents.where(F.col("dep").isin(list(s.departements)))
            .dropDuplicates(["insee_c", "type_bien"])
            .select("insee_c", "type_bien", "dep",
                    round_half_up(comma_decimal("loypredm2"), 2).alias("loyer_m2"),
                    round_half_up(comma_decimal("lwr_ipm2"), 2).alias("bas_m2"),
                    round_half_up(comma_decimal("upr_ipm2"), 2).alias("haut_m2"),
                    "typpred",
                    F.when(nb == "", None).otherwise(nb.try_cast("double").try_cast("int")).alias("nb_obs")))


def rent_reference_clean(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Reference rents of the eight départements per commune and type."""
    return rent_reference(table(spark, base_dir, "rent_refs"), s)


TYPE_LABELS = {"1": "maison", "2": "appartement"}


def type_label(code: Column) -> Column:
    return F.when(code == "1", "maison").when(code == "2", "appartement")


def sector_ranking_with_rent(spark, base_dir: str, s: Settings = DEFAULT, min_n: int = 30) -> DataFrame:
    """Sectors with enough sales ranked by median price, with rent and gross yield."""
    sec = sector_table(gold_market(spark, base_dir, s), s).where(F.col("n_total") >= min_n)
    rent = rent_reference(table(spark, base_dir, "rent_refs"), s).select(
        F.col("insee_c").alias("code_commune"), F.col("type_bien").alias("_type"), "loyer_m2")
    j = sec.withColumn("_type", type_label(F.col("code_type_local"))).join(
        rent, ["code_commune", "_type"], "left")
    w = Window.orderBy(F.desc("median"), "code_commune", "code_type_local")  # one row per sector
    return j.select("code_commune", "code_type_local", "nom_secteur", "median", "n_total", "loyer_m2",
                    (12 * F.col("loyer_m2") / F.col("median")).alias("rendement_brut"),
                    F.row_number().over(w).cast("int").alias("rank"))


def sector_equivalent_rent(spark, base_dir: str, s: Settings = DEFAULT, years: int = 10, rise: float = 0.02) -> DataFrame:
    """Monthly rent of a home bought at each sector's median price, its gross yield and the rents of ``years`` years."""
    g = gold_market(spark, base_dir, s)
    year, keys = last_year(g), ["code_commune", "code_type_local"]
    sec = sector_table(g, s, year)
    old = g.where(~F.col("est_vefa"))
    recent = exact_quantiles(old.where(F.col("annee") == year), keys, "valeur_fonciere", {"_recent": 0.5})
    whole = exact_quantiles(old, keys, "valeur_fonciere", {"_whole": 0.5})
    rent = rent_reference(table(spark, base_dir, "rent_refs"), s).select(
        F.col("insee_c").alias("code_commune"), F.col("type_bien").alias("_type"), "loyer_m2", "bas_m2", "haut_m2")
    j = (sec.join(whole, keys, "left").join(recent, keys, "left").withColumn("_type", type_label(F.col("code_type_local")))
         .join(rent, ["code_commune", "_type"], "left")
         .withColumn("prix_median", F.when(F.col("periode") == "derniere_annee", F.col("_recent")).otherwise(F.col("_whole")))
         .withColumn("surface_equivalente", F.col("prix_median") / F.col("median")))
    surface, monthly = F.col("surface_equivalente"), F.col("surface_equivalente") * F.col("loyer_m2")
    return j.select(*keys, "nom_secteur", "median", "prix_median", "surface_equivalente", monthly.alias("loyer_mensuel"),
                    (surface * F.col("bas_m2")).alias("loyer_bas"), (surface * F.col("haut_m2")).alias("loyer_haut"),
                    (12 * monthly / F.col("prix_median")).alias("rendement_brut"),
                    (12 * monthly * sum((1 + rise) ** y for y in range(years))).alias("loyers_cumules"))


def rebase_sales_to_latest_year(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Bring past sale prices of each sector to its latest yearly median and summarise."""
    g = gold_market(spark, base_dir, s)
    fl = _first_last(sector_table(g, s), s, min_years=1).select(
        "code_commune", "code_type_local", "medianes_annuelles", "first_year", "last_year", "m_last")
    j = g.where(~F.col("est_vefa")).join(fl, ["code_commune", "code_type_local"])
    y = F.least(F.greatest(F.col("annee"), F.col("first_year")), F.col("last_year"))
    m_y = F.element_at(F.col("medianes_annuelles"), (y - s.vintages[0] + 1).cast("int"))
    r = j.withColumn("_m_y", m_y).where(F.col("_m_y").isNotNull()).withColumn(
        "prix_m2_rebase", F.col("prix_m2") * F.col("m_last") / F.col("_m_y"))
    a = exact_quantiles(r, ["code_commune", "code_type_local"], "prix_m2_rebase", {"median_rebase": 0.5},
                        count_col="n")
    return a.withColumn("valeur_rebase", F.round(F.col("median_rebase") / 100, 0) * 100)


# --------------------------------------------------------------- map and trends

def price_map(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Commune price map per type and segment: last year when it has 10 sales, else all."""
    g = gold_market(spark, base_dir, s)
    ly = last_year(g)
    e = g.select("code_type_local", "code_commune", "code_departement", "nom_commune", "annee",
                 "prix_m2", "latitude", "longitude", F.explode(_segments()).alias("segment"))
    last = F.col("annee") == ly
    keys = ["code_type_local", "segment", "code_commune"]
    # every (scope, measure) pair as its own group, so one quantile pass serves all of them
    pairs = [(sc, m) for sc in ("all", "last") for m in ("prix_m2", "latitude", "longitude")]
    long = e.select(*keys, F.explode(F.array(*[
        F.when(F.lit(sc == "all") | last, F.struct(F.lit(f"{sc}|{m}").alias("what"), F.col(m).alias("value")))
        for sc, m in pairs])).alias("x")).where(F.col("x").isNotNull()).select(*keys, "x.what", "x.value")
    q = exact_quantiles(long, keys + ["what"], "value", {"q1": 0.25, "med": 0.5, "q3": 0.75})
    qw = q.groupBy(*keys).agg(*[F.max(F.when(F.col("what") == f"{sc}|{m}", F.array("q1", "med", "q3"))).alias(
        f"{ {'prix_m2': 'q', 'latitude': 'lat', 'longitude': 'lon'}[m]}_{sc}") for sc, m in pairs])
    qw = qw.select(*keys, "q_all", "q_last", F.col("lat_all")[1].alias("_la"), F.col("lat_last")[1].alias("_ll"),
                   F.col("lon_all")[1].alias("_oa"), F.col("lon_last")[1].alias("_ol")).select(
        *keys, "q_all", "q_last", F.array("_la").alias("lat_all"), F.array("_ll").alias("lat_last"),
        F.array("_oa").alias("lon_all"), F.array("_ol").alias("lon_last"))
    a = e.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if(last).alias("n_last"),
        most_frequent("nom_commune").alias("nom_commune"),
        F.min("code_departement").alias("code_departement")).join(qw, keys)
    use_last = F.col("n_last") >= 10

    def pick(c):
        return F.when(use_last, F.col(f"{c}_last")).otherwise(F.col(f"{c}_all"))

    n_used = F.when(use_last, F.col("n_last")).otherwise(F.col("n_all"))
    return a.where(n_used >= 5).select(
        "code_type_local", "segment", "code_commune", "nom_commune", "code_departement",
        n_used.alias("n_transactions"), pick("q")[0].alias("prix_m2_q1"), pick("q")[1].alias("prix_m2_median"),
        pick("q")[2].alias("prix_m2_q3"), pick("lat")[0].alias("lat"), pick("lon")[0].alias("lon"),
        F.when(use_last, F.lit(str(ly))).otherwise(F.lit(f"{s.vintages[0]}-{ly}")).alias("periode"))


def trend_table(gold: DataFrame, min_n: int = 5) -> DataFrame:
    e = gold.select("code_departement", "code_type_local", "annee", "mois", "mois_index", "prix_m2",
                    F.explode(_segments()).alias("segment"))
    a = exact_quantiles(e, ["code_departement", "code_type_local", "segment", "annee", "mois", "mois_index"],
                        "prix_m2", {"prix_m2_median": 0.5}, count_col="n_transactions")
    return a.where(F.col("n_transactions") >= min_n).select(
        "code_departement", "code_type_local", "segment", "annee", "mois", "mois_index",
        "prix_m2_median", "n_transactions")


def monthly_trend(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Monthly median per département, type and segment with at least five sales."""
    return trend_table(gold_market(spark, base_dir, s))


def write_monthly_trend(trend: DataFrame, out_dir: str) -> None:
    """Write the trend partitioned by type and segment (readers prune to one series)."""
    trend.repartition("code_type_local", "segment").write.mode("overwrite") \
        .partitionBy("code_type_local", "segment").parquet(out_dir)


SERIES = ["code_departement", "code_type_local", "segment"]


def trend_moving_average(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Three-row moving average of each monthly trend series, first two rows dropped."""
    t = trend_table(gold_market(spark, base_dir, s))
    w = Window.partitionBy(*SERIES).orderBy("mois_index")
    return (t.withColumns({"ma3": F.avg("prix_m2_median").over(w.rowsBetween(-2, 0)),
                           "_rn": F.row_number().over(w)})
            .where(F.col("_rn") > 2)
            .select(*SERIES, "mois_index", "prix_m2_median", "ma3"))


def trend_year_over_year(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Latest value of each trend series and its change against twelve rows earlier."""
    t = trend_table(gold_market(spark, base_dir, s))
    w = Window.partitionBy(*SERIES).orderBy("mois_index")
    lagged = t.withColumn("_prev", F.lag("prix_m2_median", 12).over(w))
    a = lagged.groupBy(*SERIES).agg(
        F.max_by(F.struct(F.col("mois_index"), F.col("prix_m2_median"), F.col("_prev")), "mois_index").alias("l"))
    return a.select(*SERIES, F.col("l.mois_index").alias("last_mois_index"),
                    F.col("l.prix_m2_median").alias("last_value"), F.col("l._prev").alias("prev_value"),
                    (F.col("l.prix_m2_median") / F.col("l._prev") - 1).alias("change"))


def commune_display_list(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One display label per normalised commune name, sorted."""
    g = gold_market(spark, base_dir, s)
    a = g.withColumn("nom_norm", commune_key("nom_commune")).groupBy("nom_norm").agg(
        most_frequent("nom_commune").alias("label"), F.count(F.lit(1)).alias("n_sales"))
    return a.orderBy("nom_norm")


def latest_market(gold: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Latest non-null trailing market row per commune x type, with département fallback."""
    has_c = F.col("prix_m2_median_commune_12m").isNotNull()
    has_d = F.col("prix_m2_median_dept_12m").isNotNull()
    c = gold.groupBy("code_commune", "code_type_local").agg(
        F.min("code_departement").alias("code_departement"),
        F.max_by(F.when(has_c, F.struct("mois_index", "prix_m2_median_commune_12m", "nb_ventes_commune_12m")),
                 F.when(has_c, F.struct("mois_index", "id_mutation"))).alias("c"))
    d = gold.groupBy("code_departement", "code_type_local").agg(
        F.max_by(F.when(has_d, F.col("prix_m2_median_dept_12m")),
                 F.when(has_d, F.struct("mois_index", "id_mutation"))).alias("prix_m2_median_dept_12m"))
    # at most (départements x types) rows
    j = c.join(F.broadcast(d), ["code_departement", "code_type_local"], "left")
    use_c = F.coalesce(F.col("c.nb_ventes_commune_12m") >= s.min_commune_sales_reference, F.lit(False))
    return j.select(
        "code_commune", "code_type_local",
        F.col("c.mois_index").cast("int").alias("commune_mois_index"),
        F.col("c.prix_m2_median_commune_12m").alias("prix_m2_median_commune_12m"),
        F.col("c.nb_ventes_commune_12m").alias("nb_ventes_commune_12m"),
        "prix_m2_median_dept_12m",
        F.when(use_c, F.col("c.prix_m2_median_commune_12m")).otherwise(F.col("prix_m2_median_dept_12m"))
        .alias("prix_reference"),
        F.when(use_c, "commune").otherwise("departement").alias("source"),
        "code_departement")


def market_by_month(gold: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``latest_market`` as it stood in each month with sales of the commune and type."""
    def as_of(zone: str, value: Column) -> DataFrame:
        w = Window.partitionBy(zone, "code_type_local").orderBy("mois_index")  # one row per month
        return gold.groupBy(zone, "code_type_local", "mois_index").agg(
            F.min("code_departement").alias("dep"), F.max_by(value, F.when(value.isNotNull(), F.col("id_mutation"))).alias("v")
        ).withColumn("v", F.last("v", ignorenulls=True).over(w))

    median = F.col("prix_m2_median_commune_12m")
    c = as_of("code_commune", F.when(median.isNotNull(), F.struct(median.alias("m"), F.col("nb_ventes_commune_12m").alias("n"))))
    d = as_of("code_departement", F.col("prix_m2_median_dept_12m")).select(
        F.col("code_departement").alias("dep"), "code_type_local", "mois_index", F.col("v").alias("dept"))
    use_c = F.coalesce(F.col("v.n") >= s.min_commune_sales_reference, F.lit(False))
    return c.join(d, ["dep", "code_type_local", "mois_index"], "left").select(
        "code_commune", "code_type_local", "mois_index", F.when(use_c, F.col("v.m")).otherwise(F.col("dept")).alias("prix_reference"))


LATEST_COLUMNS = ["code_commune", "code_type_local", "commune_mois_index", "prix_m2_median_commune_12m",
                  "nb_ventes_commune_12m", "prix_m2_median_dept_12m", "prix_reference", "source"]


def latest_market_row(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Latest available trailing market row per commune and type."""
    return latest_market(gold_market(spark, base_dir, s), s).select(*LATEST_COLUMNS)


def market_at_fixed_month(spark, base_dir: str, s: Settings = DEFAULT, month: int | None = None) -> DataFrame:
    """Market features of every commune and type at one month (default: the latest)."""
    g = gold_market(spark, base_dir, s)
    k = month if month is not None else g.agg(F.max("mois_index")).first()[0]
    return g.where(F.col("mois_index") == k).groupBy("code_commune", "code_type_local").agg(
        F.max("prix_m2_median_commune_12m").alias("prix_m2_median_commune_12m"),
        F.max("nb_ventes_commune_12m").alias("nb_ventes_commune_12m"),
        F.max("prix_m2_median_dept_12m").alias("prix_m2_median_dept_12m"),
        F.max("prix_m2_median_local_12m").alias("prix_m2_median_local_12m"))


def approx_zone_price_quantiles(spark, base_dir: str, s: Settings = DEFAULT,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and distinct parcels per commune and type (bounded sketches)."""
    g = gold_market(spark, base_dir, s)
    a = g.groupBy("code_commune", "code_type_local").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("prix_m2", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.approx_count_distinct("id_parcelle", 0.01).alias("n_distinct_parcels"))
    return a.select("code_commune", "code_type_local", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "n_distinct_parcels")


def match_contours(stats: DataFrame, contours: DataFrame, stats_name: str = "nom_commune",
                   contour_name: str = "nom") -> tuple[DataFrame, DataFrame]:
    """Attach map contours to commune statistics by normalised name; return rows and match rate."""
    c = contours.withColumn("_key", commune_key(contour_name)).withColumn("_hit", F.lit(True)).drop(contour_name)
    j = stats.withColumn("_key", commune_key(stats_name)).join(c, "_key", "left")
    rate = j.agg(F.avg(F.col("_hit").isNotNull().cast("double")).alias("match_rate"), F.count(F.lit(1)).alias("n"))
    return j.drop("_key", "_hit"), rate
