"""Certificates and sales of one large building."""

import datetime as dt
import time

from pyspark.sql import functions as F

from cadastra.functions.text import street_key
from cadastra.plans import certificates
from cadastra.plans.certificates import match_certificates


def _tables(spark, n):
    """Made-up sales and certificates, all at one address: surfaces 20 to 119, days over ten years."""
    day = F.date_add(F.lit(dt.date(2014, 1, 1)), (F.xxhash64("id") % 3600).cast("int"))
    address = [F.lit("75011").alias("code_postal")]
    sales = spark.range(n).select(
        F.format_string("s%06d", "id").alias("id_mutation"), F.lit("2").alias("code_type_local"),
        (20 + F.col("id") % 100).cast("double").alias("surface_bati"), day.alias("date_mutation"), *address,
        F.lit(5).alias("adresse_numero"), F.lit("RUE OBERKAMPF").alias("adresse_nom_voie"))
    certs = spark.range(n, 2 * n).select(
        F.format_string("c%06d", "id").alias("numero_dpe"), F.lit("D").alias("etiquette_dpe"), F.lit("D").alias("etiquette_ges"),
        (20 + F.col("id") * 7 % 1000 / 10).alias("surface"), F.when(F.col("id") % 7 > 0, day).alias("date_dpe"),
        F.when(F.col("id") % 5 > 0, "appartement").alias("type_batiment"), *address,
        F.lit(5).alias("numero"), street_key(F.lit("RUE OBERKAMPF")).alias("voie_cle"))
    return sales, certs


def _by_hand(sale, certs):
    near = [(abs(c.surface - sale.surface_bati) / sale.surface_bati, c) for c in certs]
    near = [(gap, c) for gap, c in near if gap <= 0.10]
    _, best = min(near, key=lambda x: (
        round(x[0], 2), not (x[1].date_dpe and x[1].date_dpe <= sale.date_mutation),
        abs((x[1].date_dpe - sale.date_mutation).days) if x[1].date_dpe else 1 << 30, x[1].numero_dpe))
    return best.numero_dpe, len(near)


def test_choice_among_many_certificates(spark):
    sales, certs = _tables(spark, 600)
    got = match_certificates(sales, certs).collect()
    held = certs.collect()
    assert {r.id_mutation: (r.numero_dpe, r.dpe_nb_candidats) for r in got} == {
        s.id_mutation: _by_hand(s, held) for s in sales.collect()}


def test_least_number_of_a_day_is_chosen(spark):
    """Made-up certificates of one day, before and after the sale, that differ only by number and building type."""
    sales, certs = _tables(spark, 1)
    for days in (-3, 0, 3):
        on_day = sales.join(certs.drop("date_dpe", "surface", "numero_dpe", "type_batiment"), "code_postal").select(
            certs.columns[1], "etiquette_ges", F.col("surface_bati").alias("surface"), "code_postal", "numero", "voie_cle",
            F.date_add("date_mutation", days).alias("date_dpe"), F.explode(F.map_from_arrays(
                F.array(*[F.lit(n) for n in ("n3", "n1", "n2", "n0")]),
                F.array(*[F.lit(t) for t in ("appartement", "immeuble", None, "maison")]))).alias("numero_dpe", "type_batiment"))
        got = match_certificates(sales, on_day).collect()
        assert [(r.numero_dpe, r.dpe_nb_candidats) for r in got] == [("n1", 3)]


def test_summary_matches_sales_once(spark, sf001):
    def windows(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    assert windows(certificates.certificate_match_summary(spark, sf001)) == windows(certificates.certificate_match(spark, sf001))


def test_large_building_is_not_matched_in_pairs(spark):
    sales, certs = _tables(spark, 60_000)
    start = time.monotonic()
    assert match_certificates(sales, certs).count() == 60_000
    assert time.monotonic() - start < 40

