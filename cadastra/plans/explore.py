"""Exploratory and diagnostic statistics of the register lines, silver and gold.

All of them are aggregates that fold rows map-side before one shuffle; rankings use
the partial group limit of ``top_n_per_group``; totals are attached to result-sized
frames only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from ..operators.combine import attach_totals, union_all
from ..operators.quantiles import exact_quantiles
from ..operators.ranking import hash_sample, hash_sample_per_group, top_n_per_group
from ..settings import DEFAULT, Settings
from ..sources.tables import DEED_LINE_CONTENT, deed_lines, read_table
from . import gold as G
from . import silver as S
from .inputs import silver_steps


def _silver(spark, base_dir, s):
    from .inputs import silver_sales

    return silver_sales(spark, base_dir, s)


def _gold(spark, base_dir, s):
    from .inputs import gold_sales

    return gold_sales(spark, base_dir, s)


def _priced_silver(spark, base_dir, s):
    return G.price_calendar(_silver(spark, base_dir, s))


# --------------------------------------------------------------- raw-line profiles

def null_profile(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Missing-value count and rate of every column of the register lines (one pass)."""
    lines = deed_lines(spark, base_dir)
    cols = lines.columns
    a = lines.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(cols)])
    return a.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_null"))
                           for i, c in enumerate(cols)])),
        F.col("_n").alias("n_rows"),
    ).select("column_name", "n_null", safe_div("n_null", "n_rows").alias("taux_null"), "n_rows")


# Declared identifier of each table checked by the key report.
DECLARED_KEYS = [
    ("deed_lines", "id_mutation"),
    ("energy_certs", "numero_dpe"),
    ("estimates", "id"),
    ("bldg_groups", "batiment_groupe_id"),
    ("tract_shapes", "code_iris"),
]


def key_uniqueness_report(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Rows, distinct keys, duplicate keys and exact repeated rows per table."""
    frames = []
    for table, key in DECLARED_KEYS:
        df = read_table(spark, base_dir, table)
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        frames.append(rows.agg(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
            F.sum("_c").cast("bigint").alias("n_rows"),
            F.count_distinct(key).alias("n_distinct"),
            F.count(F.lit(1)).alias("_n_distinct_rows")))
    u = union_all(frames)
    return u.select("table_name", "key_column", "n_rows", "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
                    (F.col("n_rows") - F.col("_n_distinct_rows")).alias("n_exact_repeats"))


def anomaly_counters(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One-pass counts of raw-line anomalies."""
    lines = deed_lines(spark, base_dir)
    dw = F.col("code_type_local").isin(list(s.dwelling_types))
    flags = lines.select(
        *DEED_LINE_CONTENT,
        F.col("valeur_fonciere").isNull().cast("int").alias("f_null"),
        (F.col("valeur_fonciere") <= 1).cast("int").alias("f_le1"),
        (dw & (F.col("surface_reelle_bati") == 0)).cast("int").alias("f_s0"),
        ((F.col("nombre_pieces_principales") >= F.col("surface_reelle_bati"))
         & (F.col("surface_reelle_bati") > 0)).cast("int").alias("f_rooms"),
        (F.col("longitude").isNull() | F.col("latitude").isNull()).cast("int").alias("f_nocoord"),
        F.col("code_commune").isNull().cast("int").alias("f_nocommune"),
    )
    per_line = flags.groupBy(*DEED_LINE_CONTENT).agg(
        F.count(F.lit(1)).alias("c"),
        *[F.sum(F.coalesce(F.col(f), F.lit(0))).alias(f) for f in
          ("f_null", "f_le1", "f_s0", "f_rooms", "f_nocoord", "f_nocommune")])
    return per_line.agg(
        F.sum("c").cast("bigint").alias("n_lines"),
        F.sum("f_null").cast("bigint").alias("n_price_null"),
        F.sum("f_le1").cast("bigint").alias("n_price_le_1"),
        F.sum("f_s0").cast("bigint").alias("n_surface_zero"),
        F.sum("f_rooms").cast("bigint").alias("n_rooms_ge_surface"),
        F.sum("f_nocoord").cast("bigint").alias("n_no_coords"),
        F.sum("f_nocommune").cast("bigint").alias("n_no_commune"),
        (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("n_exact_repeats"),
    )


def lost_sales_by_unit_type(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Unit types of the sales the dwelling-type filter removes, with share of priced sales."""
    per_sale = silver_steps(spark, base_dir, s).sales.where("nb_lignes_source > 0").select(
        F.col("nb_logements").alias("n_dw"), F.col("unit_types").alias("types"))
    marker = "\u0000all"
    tagged = per_sale.select(F.explode(F.when(
        F.col("n_dw") == 0, F.array_union(F.col("types"), F.array(F.lit(marker))))
        .otherwise(F.array(F.lit(marker)))).alias("type_local"))
    counts = tagged.groupBy("type_local").agg(F.count(F.lit(1)).alias("n_sales"))
    w = Window.partitionBy(F.lit(0))
    total = F.max(F.when(F.col("type_local") == marker, F.col("n_sales"))).over(w)
    return (counts.withColumn("share", F.col("n_sales") / total)
            .where(F.col("type_local") != marker))


# --------------------------------------------------------------- silver/gold profiles

def price_m2_percentile_profile(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per département: n, min, 0.1/1/50/99/99.9 % quantiles and max of price per m²."""
    p = _priced_silver(spark, base_dir, s)
    q = exact_quantiles(p, ["code_departement"], "prix_m2",
                        {"p001": 0.001, "p01": 0.01, "p50": 0.5, "p99": 0.99, "p999": 0.999}, count_col="n")
    mm = p.groupBy("code_departement").agg(F.min("prix_m2").alias("min"), F.max("prix_m2").alias("max"))
    return q.join(mm, "code_departement").select("code_departement", "n", "min", "p001", "p01", "p50", "p99",
                                                 "p999", "max")


def absolute_bound_violations(spark, base_dir: str, s: Settings = DEFAULT, k: int = 10) -> DataFrame:
    """The k most extreme sales below and above the absolute bounds, with side totals."""
    lo, hi = s.prix_m2_bounds
    p = _priced_silver(spark, base_dir, s)
    side = F.when(F.col("prix_m2") < lo, "low").when(F.col("prix_m2") > hi, "high")
    out = p.withColumn("side", side).where(F.col("side").isNotNull())
    extreme = F.when(F.col("side") == "low", F.col("prix_m2")).otherwise(-F.col("prix_m2"))
    top = top_n_per_group(out, ["side"], [extreme, F.col("id_mutation")], k)
    n_side = out.groupBy("side").agg(F.count(F.lit(1)).alias("n_side"))
    return (top.join(n_side, "side")  # n_side holds at most two rows
            .select("side", "rank", "id_mutation", "prix_m2", "valeur_fonciere", "surface_bati", "n_side"))


def zone_quantile_thresholds(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per commune and type: 1 %/99 % thresholds, fallback method, busiest-zone rank."""
    b = G.bounded(_priced_silver(spark, base_dir, s), s)
    a = exact_quantiles(b, ["code_commune", "code_type_local"], "prix_m2", {"q01": 0.01, "q99": 0.99},
                        count_col="n")
    w = Window.orderBy(F.desc("n"), "code_commune", "code_type_local")  # one row per zone
    return a.select(
        "code_commune", "code_type_local", "n", "q01", "q99",
        F.when(F.col("n") >= s.min_zone_sales_for_median, "commune").otherwise("departement").alias("methode"),
        F.row_number().over(w).cast("int").alias("rank_by_n"))


def surface_by_rooms(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Median, minimum and maximum built surface per type and room count."""
    sv = _silver(spark, base_dir, s).where(F.col("nb_pieces").isNotNull())
    keys = ["code_type_local", "nb_pieces"]
    q = exact_quantiles(sv, keys, "surface_bati", {"surface_median": 0.5})
    a = sv.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("surface_bati").alias("surface_min"),
                              F.max("surface_bati").alias("surface_max"))
    return a.join(q, keys, "left").select(*keys, "n", "surface_median", "surface_min", "surface_max")


STRATEGIES = ["aucune", "bornes", "quantiles", "bornes_ratio_025_4", "bornes_ratio_035_3"]


def outlier_strategy_comparison(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Compare five outlier rules on the same sales in one aggregation."""
    p = _priced_silver(spark, base_dir, s)
    lo, hi = s.prix_m2_bounds
    in_b = F.col("prix_m2").between(lo, hi)
    b = p.where(in_b)
    zq = exact_quantiles(b, ["code_commune", "code_type_local"], "prix_m2", {"_q01": 0.01, "_q99": 0.99})
    commune, dept = G.zone_reference(b, s)
    j = (p.join(zq, ["code_commune", "code_type_local"], "left")
         .join(commune, ["code_commune", "code_type_local"], "left")
         .join(F.broadcast(dept), ["code_departement", "code_type_local"], "left"))
    ref = F.when(F.col("_n_commune") >= s.min_zone_sales_for_median, F.col("_med_commune")) \
        .otherwise(F.col("_med_dept"))
    ratio = F.col("prix_m2") / ref

    def ratio_ok(a, z):
        return in_b & (ref.isNull() | ratio.between(a, z))

    strategies = F.array(
        F.lit("aucune"),
        F.when(in_b, F.lit("bornes")),
        F.when(in_b & F.col("prix_m2").between(F.col("_q01"), F.col("_q99")), F.lit("quantiles")),
        F.when(ratio_ok(0.25, 4.0), F.lit("bornes_ratio_025_4")),
        F.when(ratio_ok(0.35, 3.0), F.lit("bornes_ratio_035_3")),
    )
    e = j.select("prix_m2", F.explode(F.filter(strategies, lambda x: x.isNotNull())).alias("strategy"))
    a = e.groupBy("strategy").agg(F.count(F.lit(1)).alias("n_kept"), F.min("prix_m2").alias("min"),
                                  F.max("prix_m2").alias("max")).join(
        exact_quantiles(e, ["strategy"], "prix_m2", {"median": 0.5, "p01": 0.01}), "strategy", "left")
    w = Window.partitionBy(F.lit(0))  # five rows
    total = F.max(F.when(F.col("strategy") == "aucune", F.col("n_kept"))).over(w)
    return a.select("strategy", "n_kept", (F.lit(1.0) - F.col("n_kept") / total).alias("loss"),
                    "median", "p01", "min", "max")


def coordinate_anomalies(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Out-of-bounds coordinates per commune and how many an axis swap would fix."""
    located = silver_steps(spark, base_dir, s).located
    out = located.where(~S.in_bounds(s))
    swap_ok = F.col("longitude").between(*s.lat_bounds) & F.col("latitude").between(*s.lon_bounds)
    return out.groupBy("code_departement", "code_commune").agg(
        F.count(F.lit(1)).alias("n_out"), F.count_if(swap_ok).alias("n_swap_valid"),
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"))


def room_size_outliers(spark, base_dir: str, s: Settings = DEFAULT, k: int = 20) -> DataFrame:
    """Sales with less than 8 m² per room before neutralisation: the k worst and the share."""
    coherent = silver_steps(spark, base_dir, s).coherent
    r = coherent.where(F.col("nb_pieces") > 0).withColumn(
        "m2_par_piece", F.col("surface_bati") / F.col("nb_pieces"))
    below = r.where(F.col("m2_par_piece") < s.min_m2_per_room)
    worst = below.orderBy("m2_par_piece", "id_mutation").limit(k).select(
        "id_mutation", "surface_bati", "nb_pieces", "m2_par_piece")
    totals = r.agg(F.count_if(F.col("m2_par_piece") < s.min_m2_per_room).alias("n_below"),
                   F.count(F.lit(1)).alias("_n_rooms"))
    return attach_totals(worst, totals).select(
        "id_mutation", "surface_bati", "nb_pieces", "m2_par_piece", "n_below",
        (F.col("n_below") / F.col("_n_rooms")).alias("share_below"))


def preview_price_by_dept_type(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Price per m² by département x type and by year (n, p10, median, p90)."""
    g = _gold(spark, base_dir, s)

    probs = {"p10": 0.1, "median": 0.5, "p90": 0.9}
    a = exact_quantiles(g, ["code_departement", "code_type_local"], "prix_m2", probs, count_col="n").select(
        F.lit("dep_type").alias("grouping"), "code_departement", "code_type_local",
        F.lit(None).cast("int").alias("annee"), "n", *probs)
    b = exact_quantiles(g, ["annee"], "prix_m2", probs, count_col="n").select(
        F.lit("annee").alias("grouping"), F.lit(None).cast("string").alias("code_departement"),
        F.lit(None).cast("string").alias("code_type_local"), "annee", "n", *probs)
    return a.unionByName(b)


def district_market_report(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per district, type and year price quantiles and the spread between districts."""
    from .inputs import gold_market

    g = gold_market(spark, base_dir, s).where(F.col("arrondissement").isNotNull())
    keys = ["ville", "arrondissement", "code_type_local", "annee"]
    a = g.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("prix_m2_reference_12m").isNotNull().cast("double")).alias("share_with_reference")).join(
        exact_quantiles(g, keys, "prix_m2", {"p25": 0.25, "median": 0.5, "p75": 0.75}), keys, "left")
    w = Window.partitionBy("ville", "code_type_local", "annee")
    return a.withColumn("facteur_max_min", F.max("median").over(w) / F.min("median").over(w)).select(
        "ville", "arrondissement", "code_type_local", "annee", "n", "p25", "median", "p75",
        "facteur_max_min", "share_with_reference")


def write_semicolon_csv(df: DataFrame, out_dir: str) -> None:
    """Write a small report as one ';'-separated CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("sep", ";").option("header", True).csv(out_dir)


def dataset_fingerprint(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per département n and median price per m², with run-wide totals and config hash."""
    g = _gold(spark, base_dir, s)
    a = g.groupBy("code_departement").agg(
        F.count(F.lit(1)).alias("n"), F.min("annee").alias("_amin"), F.max("annee").alias("_amax")).join(
        exact_quantiles(g, ["code_departement"], "prix_m2", {"prix_m2_median": 0.5}), "code_departement")
    w = Window.partitionBy(F.lit(0))
    return a.select("code_departement", "n", "prix_m2_median",
                    F.sum("n").over(w).cast("bigint").alias("n_total"),
                    F.min("_amin").over(w).cast("int").alias("annee_min"),
                    F.max("_amax").over(w).cast("int").alias("annee_max"),
                    F.lit(s.config_hash()).alias("config_hash"))


def sales_sample_extract(spark, base_dir: str, s: Settings = DEFAULT, n: int = 1000,
                         seed: int = 42) -> DataFrame:
    """Reproducible extract of n clean sales chosen by a seeded hash of the sale id."""
    sv = _silver(spark, base_dir, s)
    return hash_sample(sv, "id_mutation", n, seed)


def sample_per_department(spark, base_dir: str, s: Settings = DEFAULT, n: int = 20,
                          seed: int = 42) -> DataFrame:
    """n gold sales per département chosen by a seeded hash of the sale id."""
    g = _gold(spark, base_dir, s)
    return hash_sample_per_group(g, ["code_departement"], "id_mutation", n, seed, "rank_in_dep").select(
        "code_departement", "id_mutation", "rank_in_dep")


def certificate_scope_list(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Postal codes per département for which certificates must be fetched."""
    sv = _silver(spark, base_dir, s)
    a = sv.groupBy("code_departement").agg(F.array_sort(F.collect_set("code_postal")).alias("codes_postaux"))
    return a.select("code_departement", "codes_postaux", F.size("codes_postaux").cast("int").alias("n_codes"))


def outlier_strategy_drops(spark, base_dir: str, s: Settings = DEFAULT, low: float = 0.25, high: float = 4.0,
                           k: int = 10) -> DataFrame:
    """The k bounded sales a ratio rule would drop, most extreme ratio first (both sides)."""
    b = G.bounded(_priced_silver(spark, base_dir, s), s)
    commune, dept = G.zone_reference(b, s)
    j = (b.join(commune, ["code_commune", "code_type_local"], "left")
         .join(F.broadcast(dept), ["code_departement", "code_type_local"], "left"))
    ref = F.when(F.col("_n_commune") >= s.min_zone_sales_for_median, F.col("_med_commune")) \
        .otherwise(F.col("_med_dept"))
    r = j.withColumn("mediane_reference", ref).withColumn("ratio", F.col("prix_m2") / F.col("mediane_reference"))
    dropped = r.where(~F.col("ratio").between(low, high))
    extreme = F.abs(F.log("ratio"))
    return (dropped.orderBy(extreme.desc(), "id_mutation").limit(k)
            .select("id_mutation", "code_commune", "code_type_local", "prix_m2", "mediane_reference", "ratio"))


def write_sales_sample(spark, base_dir: str, out_dir: str, s: Settings = DEFAULT, n: int = 1000,
                       seed: int = 42) -> None:
    """Write the reproducible extract of clean sales as one ';'-separated CSV with header."""
    write_semicolon_csv(sales_sample_extract(spark, base_dir, s, n, seed), out_dir)


def export_district_market(spark, base_dir: str, out_dir: str, s: Settings = DEFAULT) -> None:
    """Write the district market report as one ';'-separated CSV with header."""
    write_semicolon_csv(district_market_report(spark, base_dir, s).orderBy(
        "ville", "arrondissement", "code_type_local", "annee"), out_dir)
