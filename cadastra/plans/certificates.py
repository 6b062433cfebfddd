"""Energy-performance certificates: parsing, matching to sales, zone indicators, analyses.

Sales and certificates of an address (postal code, house number, normalised street) never
meet in pairs, so a large condominium with thousands of both costs no more than its rows:

1. The distinct surfaces sold there meet the distinct surfaces certified there, within
   ±10 %. That tells how many certificates are compatible and which surfaces are closest.
2. Sales and the certificates of those surfaces are put in order of time, and each sale takes
   the last certificate before it or, if there is none, the first one after it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from ..functions.text import leading_number, street_key, strip_house_number, strip_postal_tail
from ..operators.combine import union_all
from ..operators.quantiles import exact_quantiles
from ..settings import DEFAULT, TYPE_FLAT, TYPE_HOUSE, Settings
from ..sources.tables import table_or_empty
from .inputs import _memo, gold_market, gold_sales, table

ENERGY_CLASSES = ["A", "B", "C", "D", "E", "F", "G"]
# log-surface bucket width; a ±10 % band spans at most three buckets
SURFACE_BUCKET = 0.1


def parse_certificates(certs: DataFrame) -> DataFrame:
    """Typed certificates with a valid class and an address key, one per number."""
    cls = F.upper(F.trim(F.col("etiquette_dpe")))
    year = F.col("annee_construction")
    street = street_key(strip_postal_tail(strip_house_number(F.col("adresse_ban"))))
    return (certs.dropDuplicates(["numero_dpe"])
            .where(cls.isin(ENERGY_CLASSES))
            .select(
                "numero_dpe", cls.alias("etiquette_dpe"), "etiquette_ges",
                F.col("surface_habitable_logement").alias("surface"),
                F.trim(F.col("date_etablissement_dpe")).try_cast("date").alias("date_dpe"),
                "type_batiment",
                F.when(year.between(1000, 2030), year).cast("int").alias("annee_construction"),
                "deperditions_enveloppe",
                F.col("code_postal_ban").alias("code_postal"),
                leading_number("adresse_ban").alias("numero"),
                F.nullif(street, F.lit("")).alias("voie_cle"),
                "type_generateur_chauffage_principal"))


def _bucket(c):
    return F.floor(F.log(c) / SURFACE_BUCKET).cast("long")


def type_compatible(sale_type, cert_type):
    return (cert_type.isNull()
            | ((sale_type == "1") & (cert_type == "maison"))
            | ((sale_type == "2") & cert_type.isin("appartement", "immeuble")))


def _sold_type(cert_type):
    """Type of the sales that a certificate's building suits: a house, a flat or "any"; NULL when it suits none."""
    return (F.when(cert_type.isNull(), "any").when(cert_type == "maison", TYPE_HOUSE)
            .when(cert_type.isin("appartement", "immeuble"), TYPE_FLAT))


# What gold takes from a matched certificate besides the match itself.
CARRIED = {"annee_construction": "_dpe_annee", "deperditions_enveloppe": "_deperd",
           "type_generateur_chauffage_principal": "dpe_type_chauffage"}


def match_certificates(sales: DataFrame, parsed: DataFrame, s: Settings = DEFAULT,
                       carried: dict[str, str] | None = None) -> DataFrame:
    """Best certificate per sale: closest surface, dated before the sale, nearest date.

    ``carried`` names further columns of the certificate to bring along, and what to call them.
    """
    carried = carried or {}
    tol = s.certificate_surface_tolerance
    lo, hi = math.log(1 - tol - 0.01), math.log(1 + tol + 0.01)
    address, asked = ["k_cp", "k_num", "k_voie"], ["k_cp", "k_num", "k_voie", "code_type_local", "surface_bati"]
    sale = sales.where(F.col("surface_bati") > 0).select(
        "id_mutation", "code_type_local", "surface_bati", "date_mutation", F.col("code_postal").alias("k_cp"),
        F.col("adresse_numero").alias("k_num"), street_key("adresse_nom_voie").alias("k_voie")).dropna(subset=address)
    place = [*address, "surface", "k_type"]
    certs = parsed.where(F.col("surface") > 0).withColumnsRenamed(
        {"code_postal": "k_cp", "numero": "k_num", "voie_cle": "k_voie"}).withColumn(
        "k_type", _sold_type(F.col("type_batiment"))).dropna(subset=place)

    # surfaces meet surfaces: how many certificates are compatible, and which surfaces are the closest
    wanted = sale.select(*asked).distinct().withColumn("k_b", F.explode(F.sequence(
        F.floor((F.log("surface_bati") + lo) / SURFACE_BUCKET).cast("long"),
        F.floor((F.log("surface_bati") + hi) / SURFACE_BUCKET).cast("long"))))
    held = (certs.select(*place, _bucket("surface").alias("k_b")).repartition(*address, "k_b")
            .groupBy(*place, "k_b").agg(F.count(F.lit(1)).alias("n")))

    def ecart(surface):
        return F.abs(surface - F.col("surface_bati")) / F.col("surface_bati")

    near = (wanted.join(held, [*address, "k_b"]).where((F.col("k_type") == "any") | (F.col("k_type") == F.col("code_type_local")))
            .where(ecart(F.col("surface")) <= tol)
            .groupBy(*asked).agg(F.sum("n").cast("int").alias("n"), F.min(F.round(ecart(F.col("surface")), 2)).alias("least"),
                                 F.collect_list(F.struct("surface", "k_type")).alias("near"))
            .select(*asked, F.col("n").alias("dpe_nb_candidats"),
                    F.inline(F.filter("near", lambda x: F.round(ecart(x["surface"]), 2) == F.col("least")))))

    # among the closest, the last certificate up to the day of the sale, else the first after it
    dated = near.join(certs, place).select(*asked, F.col("date_dpe").alias("day"), F.struct(
        "numero_dpe", "etiquette_dpe", "etiquette_ges", *carried, ecart(F.col("surface")).alias("ecart"), "date_dpe",
        "dpe_nb_candidats").alias("b"))
    events = dated.withColumn("id_mutation", F.lit(None).cast("string")).withColumn("is_sale", F.lit(False)).unionByName(
        sale.withColumn("is_sale", F.lit(True)).withColumnRenamed("date_mutation", "day"), allowMissingColumns=True)
    group, number = Window.partitionBy(*asked), F.desc("b.numero_dpe")  # of one day's certificates the least number counts, so it comes last
    on_a_day = F.when(F.col("day").isNotNull(), F.col("b"))
    best = events.select(
        "id_mutation", "is_sale", "day",
        F.last(on_a_day, ignorenulls=True).over(group.orderBy("day", "is_sale", number).rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.last(on_a_day, ignorenulls=True).over(group.orderBy(F.desc("day"), "is_sale", number).rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.min_by("b", F.col("b.numero_dpe")).over(group).alias("any")).where("is_sale")
    # without a day on either side only the number decides
    best = best.select("id_mutation", F.when(F.col("day").isNotNull(), F.coalesce("before", "after", "any")).otherwise(
        F.col("any")).alias("b")).where("b is not null").select("id_mutation", "b", "b.dpe_nb_candidats")
    return best.select(
        "id_mutation", F.col("b.numero_dpe").alias("numero_dpe"), F.col("b.etiquette_dpe").alias("dpe_classe"),
        F.col("b.etiquette_ges").alias("dpe_ges"), F.round("b.ecart", 4).alias("dpe_ecart_surface"),
        "dpe_nb_candidats",
        F.when(F.col("dpe_nb_candidats") == 1, "exacte").otherwise("probable").alias("dpe_qualite_appariement"),
        F.col("b.date_dpe").alias("dpe_date"), *[F.col(f"b.{c}").alias(name) for c, name in carried.items()])


def zone_share(parsed: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Share of F/G certificates per postal code with at least 30 certificates."""
    a = parsed.groupBy("code_postal").agg(
        F.count(F.lit(1)).cast("int").alias("zone_nb_dpe"),
        F.avg(F.col("etiquette_dpe").isin("F", "G").cast("double")).alias("zone_part_dpe_fg"))
    return a.where(F.col("zone_nb_dpe") >= s.certificate_zone_min)


def construction_period(year):
    return (F.when(year < 1949, "avant 1949").when(year < 1975, "1949-1974").when(year < 1990, "1975-1989")
            .when(year < 2006, "1990-2005").when(year.isNotNull(), "depuis 2006"))


def certificate_columns(gold: DataFrame, parsed: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Gold rows with their matched certificate's columns and the share of poor classes in their postal code."""
    j = (gold.join(match_certificates(gold, parsed, s, CARRIED), "id_mutation", "left")
         .join(zone_share(parsed, s), "code_postal", "left"))
    return j.withColumns({
        "annee_construction": F.col("_dpe_annee"),
        "periode_construction": construction_period(F.col("_dpe_annee")),
        "dpe_deperdition_enveloppe_m2": F.round(safe_div("_deperd", "surface_bati"), 3),
        "zone_part_dpe_fg": F.round("zone_part_dpe_fg", 4),
    }).drop("_dpe_annee", "_deperd")


def parsed_certificates(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """All certificates of a folder, parsed once per application; none when it holds no certificates."""
    return _memo(spark, "certificates", base_dir, s, lambda: parse_certificates(table_or_empty(spark, base_dir, "energy_certs")))


def _attached(spark, base_dir, s, gold=None):
    return certificate_columns(gold if gold is not None else gold_sales(spark, base_dir, s), parsed_certificates(spark, base_dir, s), s)


# --------------------------------------------------------------- jobs

def certificate_parse(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Raw certificates parsed into typed rows with an address key."""
    return parsed_certificates(spark, base_dir, s).drop("type_generateur_chauffage_principal")


def certificate_match(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Most likely certificate of each clean sale."""
    return match_certificates(gold_sales(spark, base_dir, s), parsed_certificates(spark, base_dir, s), s)


def certificate_zone_share(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Share of F/G certificates per postal code where there are enough of them."""
    return zone_share(parsed_certificates(spark, base_dir, s), s)


def certificate_columns_attach(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Certificate-derived columns of every gold sale."""
    return _attached(spark, base_dir, s).select(
        "id_mutation", "dpe_classe", "annee_construction", "periode_construction",
        "dpe_deperdition_enveloppe_m2", "zone_nb_dpe", "zone_part_dpe_fg")


def certificate_match_summary(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Match coverage: total, matched, by quality, zone-share coverage, by type."""
    a = _attached(spark, base_dir, s)
    matched = F.col("numero_dpe").isNotNull()
    # all sales and each type of dwelling are counted in one pass, as matching is what costs
    g = a.rollup("code_type_local").agg(
        F.grouping("code_type_local").alias("of_all"), F.count(F.lit(1)).alias("total"), F.count_if(matched).alias("matched"),
        F.count_if(F.col("dpe_qualite_appariement") == "exacte").alias("exacte"),
        F.count_if(F.col("dpe_qualite_appariement") == "probable").alias("probable"),
        F.count_if(F.col("zone_part_dpe_fg").isNotNull()).alias("with_share"))

    def line(dimension, value, n):
        return F.struct(F.lit(dimension).alias("dimension"), value.alias("value"), F.col(n).alias("n"), (F.col(n) / F.col("total")).alias("share"))

    top = F.array(*[line(d, F.lit(v), c) for d, v, c in [
        ("total", "all", "total"), ("matched", "all", "matched"), ("qualite", "exacte", "exacte"),
        ("qualite", "probable", "probable"), ("zone", "with_share", "with_share")]])
    return g.select(F.inline(F.when(F.col("of_all") == 1, top).otherwise(F.array(line("type", F.col("code_type_local"), "matched")))))


def match_coverage_breakdown(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Match rate by quality, sale year and dwelling type."""
    a = _attached(spark, base_dir, s).withColumn(
        "qualite", F.coalesce(F.col("dpe_qualite_appariement"), F.lit("aucune")))
    c = a.groupBy("annee", "code_type_local", "qualite").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("annee", "code_type_local")
    return c.withColumn("share", F.col("n") / F.sum("n").over(w))


def surface_gap_histogram(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Histogram of the relative surface gap of matched certificates."""
    m = match_certificates(gold_sales(spark, base_dir, s), parsed_certificates(spark, base_dir, s), s)
    e = F.col("dpe_ecart_surface")
    b = (F.when(e < 0.01, "0-1%").when(e < 0.02, "1-2%").when(e < 0.05, "2-5%").when(e <= 0.10, "5-10%"))
    c = m.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0))))


def candidate_count_histogram(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """How many compatible certificates each matched sale had."""
    c = match_certificates(gold_sales(spark, base_dir, s), parsed_certificates(spark, base_dir, s), s).groupBy("dpe_nb_candidats").agg(F.count(F.lit(1)).alias("n"))
    return c.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(0))))


def _indexed(spark, base_dir, s):
    """Matched gold sales with a positive reference price and their price index, written once for all reports on them."""
    def build():
        a = _attached(spark, base_dir, s, gold=gold_market(spark, base_dir, s))
        return a.where(F.col("dpe_classe").isNotNull() & (F.col("prix_m2_reference_12m") > 0)).select(
            "id_mutation", "est_vefa", "dpe_classe", "periode_construction", "dpe_ecart_surface", "dpe_qualite_appariement",
            (100 * F.col("prix_m2") / F.col("prix_m2_reference_12m")).alias("indice"))

    return _memo(spark, "indexed_sales", base_dir, s, build)


def energy_class_price_index(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Median price index by energy class and its gap to class D."""
    c = exact_quantiles(_indexed(spark, base_dir, s), ["dpe_classe"], "indice", {"indice_median": 0.5},
                        count_col="n")
    w = Window.partitionBy(F.lit(0))
    d = F.max(F.when(F.col("dpe_classe") == "D", F.col("indice_median"))).over(w)
    return c.withColumn("ecart_vs_d", F.col("indice_median") - d)


def new_vs_existing_class_mix(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Class mix and price index of new-build versus existing sales."""
    i = _indexed(spark, base_dir, s).withColumn(
        "marche", F.when(F.col("est_vefa"), "neuf").otherwise("ancien"))
    c = exact_quantiles(i, ["marche", "dpe_classe"], "indice", {"indice_median": 0.5}, count_col="n")
    return c.withColumn("share_in_market", F.col("n") / F.sum("n").over(Window.partitionBy("marche"))).select(
        "marche", "dpe_classe", "n", "share_in_market", "indice_median")


def _discount(df: DataFrame, keys: list) -> DataFrame:
    cd = F.col("dpe_classe").isin("C", "D")
    fg = F.col("dpe_classe").isin("F", "G")
    a = df.groupBy(*keys).agg(F.count_if(cd).alias("n_cd"), F.count_if(fg).alias("n_fg"))
    a = (a.join(exact_quantiles(df.where(cd), keys, "indice", {"med_cd": 0.5}), keys, "left")
         .join(exact_quantiles(df.where(fg), keys, "indice", {"med_fg": 0.5}), keys, "left"))
    return a.withColumn("decote", F.col("med_fg") - F.col("med_cd"))


def within_period_class_discount(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """F/G versus C/D price discount within each construction period (existing homes)."""
    i = _indexed(spark, base_dir, s).where(~F.col("est_vefa") & F.col("periode_construction").isNotNull())
    return _discount(i, ["periode_construction"])


def discount_by_match_precision(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """F/G versus C/D discount by surface-gap bucket and by match quality."""
    i = _indexed(spark, base_dir, s).where(~F.col("est_vefa"))
    e = F.col("dpe_ecart_surface")
    buckets = F.when(e < 0.02, "<2%").when(e < 0.05, "2-5%").otherwise("5-10%")
    a = _discount(i.withColumn("value", buckets), ["value"]).withColumn("dimension", F.lit("ecart"))
    b = _discount(i.withColumn("value", F.col("dpe_qualite_appariement")), ["value"]).withColumn(
        "dimension", F.lit("qualite"))
    cols = ["dimension", "value", "n_cd", "n_fg", "med_cd", "med_fg", "decote"]
    return union_all([a.select(*cols), b.select(*cols)])


def zone_share_price_correlation(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Pearson correlation of the postal-code F/G share and price per m²."""
    g = gold_sales(spark, base_dir, s)
    z = zone_share(parsed_certificates(spark, base_dir, s), s)
    j = g.join(z, "code_postal")
    a = j.agg(F.count(F.lit(1)).alias("n"), F.corr("zone_part_dpe_fg", "prix_m2").alias("_r"),
              F.stddev_pop("zone_part_dpe_fg").alias("_sx"), F.stddev_pop("prix_m2").alias("_sy"))
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return a.select("n", F.when(ok, F.col("_r")).alias("pearson"))


def zone_energy_lookup(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One zone indicator per postal code and the certificate coverage of its sales."""
    a = _attached(spark, base_dir, s)
    return a.groupBy("code_postal").agg(
        F.max("zone_part_dpe_fg").alias("zone_part_dpe_fg"), F.max("zone_nb_dpe").alias("zone_nb_dpe"),
        F.count(F.lit(1)).alias("n_sales"),
        F.avg(F.col("dpe_classe").isNotNull().cast("double")).alias("couverture_dpe"))


def street_key_normalise(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Normalised street key of every distinct register street name."""
    from ..sources.tables import deed_lines

    v = deed_lines(spark, base_dir).select("adresse_nom_voie").where(F.col("adresse_nom_voie").isNotNull())
    return v.distinct().select("adresse_nom_voie", street_key("adresse_nom_voie").alias("voie_cle"))
