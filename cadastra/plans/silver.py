"""Silver job: raw register lines -> one clean row per single-dwelling house or flat sale.

A sale (``id_mutation``) spans several lines (one per lot x parcel x unit). The job

1. drops strict duplicate lines (the same line published in two yearly files),
2. keeps ordinary and new-build sales with a positive price,
3. collapses lines to distinct dwellings of type house/flat,
4. aggregates one header row per sale,
5. sets aside multi-dwelling sales, and
6. filters tiny surfaces and missing or incoherent coordinates.

The raw lines are read and shuffled once: ``sale_table`` folds each sale's lines into one row
with all that silver, its side table, the loss journal and the report of lost sales need. A
sale has a few dozen lines at most, so its distinct dwellings and plots fit into that row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from ..functions.stats import median_of_few
from ..operators.quantiles import exact_medians
from ..session import materialize
from ..settings import DEFAULT, Settings
from ..sources.tables import DEED_LINE_CONTENT

SILVER_COLUMNS = [
    "id_mutation", "date_mutation", "nature_mutation", "code_departement", "code_commune",
    "nom_commune", "code_postal", "id_parcelle", "code_type_local", "type_local",
    "valeur_fonciere", "ecart_valeur", "surface_bati", "nb_pieces", "nb_logements",
    "nb_parcelles", "surface_terrain", "longitude", "latitude", "nb_lignes_source",
    "adresse_numero", "adresse_suffixe", "adresse_nom_voie", "lot1_numero",
]

DWELLING_KEY = ["id_mutation", "id_parcelle", "code_type_local", "type_local",
                "surface_reelle_bati", "nombre_pieces_principales"]


@dataclass
class SilverStages:
    """Lazy DataFrames of every cleaning step after the lines are folded into sales."""

    sales: DataFrame            # one row per sale of the register, see sale_table
    per_sale: DataFrame         # sales with a dwelling of type house/flat (step 5)
    multi_dwelling: DataFrame   # sales with more than one dwelling (set aside at step 6)
    located: DataFrame          # step 8: surface and coordinates present
    coherent: DataFrame         # step 9, rooms not yet neutralised
    silver: DataFrame           # final silver rows
    settings: Settings


def nature_ok(s: Settings):
    return F.col("nature_mutation").isin(list(s.natures))


def price_ok():
    return F.col("valeur_fonciere") > 0


def in_bounds(s: Settings, lat="latitude", lon="longitude"):
    return (F.col(lat).between(*s.lat_bounds) & F.col(lon).between(*s.lon_bounds))


def _total(values: Column) -> Column:
    """Sum of an array's numbers, NULL when it has none."""
    known = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda total, v: total + v))


def sale_table(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per sale: line counts of the first cleaning steps, and what its priced lines say.

    Strict duplicates are folded before the sale is, with the same partitioning by sale.
    """
    distinct_lines = lines.repartition("id_mutation").groupBy(*DEED_LINE_CONTENT).agg(F.count(F.lit(1)).alias("_copies"))
    kept = F.coalesce(nature_ok(s) & price_ok(), F.lit(False))
    dwelling = kept & F.coalesce(F.col("code_type_local").isin(list(s.dwelling_types)), F.lit(False))
    # One dwelling line gives the whole address (fields never mixed across lines).
    address = ["adresse_numero", "adresse_suffixe", "adresse_nom_voie", "lot1_numero"]
    addr_order = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ["lot1_numero", *address[:3]]])
    of_kept = lambda c: F.when(kept, F.col(c))
    folded = distinct_lines.groupBy("id_mutation").agg(
        F.sum("_copies").alias("lines_read"), F.count(F.lit(1)).alias("lines_distinct"),
        F.count_if(nature_ok(s)).alias("lines_of_nature"), F.count_if(kept).alias("nb_lignes_source"),
        F.max(of_kept("valeur_fonciere")).alias("valeur_fonciere"),
        (F.max(of_kept("valeur_fonciere")) - F.min(of_kept("valeur_fonciere"))).alias("ecart_valeur"),
        median_of_few(of_kept("longitude")).alias("longitude"), median_of_few(of_kept("latitude")).alias("latitude"),
        *[F.min(of_kept(c)).alias(c) for c in ("date_mutation", "nature_mutation", "code_commune", "nom_commune", "code_postal",
                                               "code_departement")],
        F.collect_set(F.when(dwelling, F.struct(*DWELLING_KEY[1:]))).alias("_dwellings"),
        F.collect_set(F.when(kept, F.struct("id_parcelle", "surface_terrain"))).alias("_plots"),
        F.collect_set(F.when(kept, F.coalesce("type_local", F.lit("terrain")))).alias("unit_types"),
        F.min_by(F.struct(*address), F.when(dwelling, addr_order)).alias("_address"))
    dwellings = F.col("_dwellings")
    of_type = lambda code: F.size(F.filter(dwellings, lambda d: d["code_type_local"] == code)).cast("bigint")
    parcels = F.filter(F.array_distinct(F.transform(dwellings, lambda d: d["id_parcelle"])), lambda p: p.isNotNull())
    return folded.select(
        "*", _total(F.transform(dwellings, lambda d: d["surface_reelle_bati"])).alias("surface_bati"),
        _total(F.transform(dwellings, lambda d: d["nombre_pieces_principales"])).alias("nb_pieces"),
        F.size(dwellings).cast("bigint").alias("nb_logements"), F.size(parcels).cast("bigint").alias("nb_parcelles"),
        of_type("1").alias("nb_maisons"), of_type("2").alias("nb_appartements"),
        F.array_min(F.transform(dwellings, lambda d: F.struct(
            d["id_parcelle"].alias("id_parcelle"), d["code_type_local"].alias("code_type_local"), d["type_local"].alias("type_local")))).alias("_first"),
        _total(F.transform("_plots", lambda plot: plot["surface_terrain"])).alias("surface_terrain"),
        *[F.col(f"_address.{c}").alias(c) for c in address],
    ).select("*", "_first.*").drop("_dwellings", "_plots", "_address", "_first")


def silver_stages(lines: DataFrame, s: Settings = DEFAULT) -> SilverStages:
    """All stages from raw lines; the folded sales are written once for them."""
    return stages_of_sales(materialize(sale_table(lines, s), "sales"), s)


def stages_of_sales(sales: DataFrame, s: Settings = DEFAULT) -> SilverStages:
    per_sale = sales.where("nb_logements > 0").select(*SILVER_COLUMNS, "nb_maisons", "nb_appartements")
    multi = per_sale.where(F.col("nb_logements") > 1)
    single = per_sale.where(F.col("nb_logements") == 1)
    sized = single.where(F.col("surface_bati") >= s.min_surface)
    located = sized.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("code_commune").isNotNull())
    # One centroid per département (a département can hold a third of the sales: exact
    # medians without gathering it); at most ~100 rows, so broadcasting it is safe.
    centroids = exact_medians(located, ["code_departement"], {"_dep_lat": "latitude", "_dep_lon": "longitude"})
    coherent = (located.join(F.broadcast(centroids), "code_departement", "left")
                .where(in_bounds(s)
                       & (F.abs(F.col("latitude") - F.col("_dep_lat")) <= s.max_centroid_gap_deg)
                       & (F.abs(F.col("longitude") - F.col("_dep_lon")) <= s.max_centroid_gap_deg))
                .drop("_dep_lat", "_dep_lon"))
    silver = coherent.withColumn(
        "nb_pieces",
        F.when(safe_div("surface_bati", "nb_pieces") < s.min_m2_per_room, F.lit(None).cast("double"))
        .otherwise(F.col("nb_pieces")),
    ).select(*SILVER_COLUMNS)
    return SilverStages(sales, per_sale, multi, located, coherent, silver, s)


def build_silver(lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return silver_stages(lines, s).silver


def rooms_neutralised(coherent: DataFrame, s: Settings = DEFAULT):
    """Condition under which a room count is impossible and gets neutralised."""
    return safe_div(coherent["surface_bati"], coherent["nb_pieces"]) < s.min_m2_per_room


def loss_journal(st: SilverStages) -> DataFrame:
    """Lines and sales left after each of the ten cleaning steps, in one pass.

    Each sale carries how far it got (lines per step, flags per later step); a
    single global aggregate then gives every step's counts.
    """
    s = st.settings
    single = F.col("nb_logements") == 1
    sized = single & (F.col("surface_bati") >= s.min_surface)
    placed = sized & F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & F.col("code_commune").isNotNull()
    flags = st.sales.select(
        "id_mutation", F.col("lines_read").alias("l0"), F.col("lines_distinct").alias("l1"), F.col("lines_of_nature").alias("l2"),
        F.col("nb_lignes_source").alias("l3"), F.when(F.col("nb_logements") > 0, F.col("nb_logements")).alias("nb_logements"),
        single.alias("ok6"), sized.alias("ok7"), placed.alias("ok8")).join(
        st.coherent.select("id_mutation", F.lit(True).alias("ok9")), "id_mutation", "left")
    agg = flags.agg(
        F.sum("l0").alias("l0"), F.count(F.lit(1)).alias("s0"),
        F.sum("l1").alias("l1"), F.count(F.lit(1)).alias("s1"),
        F.sum("l2").alias("l2"), F.count_if(F.col("l2") > 0).alias("s2"),
        F.sum("l3").alias("l3"), F.count_if(F.col("l3") > 0).alias("s3"),
        F.sum("nb_logements").alias("l4"), F.count("nb_logements").alias("s4"),
        F.count("nb_logements").alias("l5"), F.count("nb_logements").alias("s5"),
        F.count_if("ok6").alias("l6"), F.count_if("ok6").alias("s6"),
        F.count_if("ok7").alias("l7"), F.count_if("ok7").alias("s7"),
        F.count_if("ok8").alias("l8"), F.count_if("ok8").alias("s8"),
        F.count_if(F.coalesce("ok9", F.lit(False))).alias("l9"),
        F.count_if(F.coalesce("ok9", F.lit(False))).alias("s9"),
    )
    rows = []
    for k in range(10):
        prev = F.col(f"s{k - 1}") if k else None
        rows.append(F.struct(
            F.lit(k).alias("step"),
            F.coalesce(F.col(f"l{k}"), F.lit(0)).cast("bigint").alias("n_lines"),
            F.col(f"s{k}").cast("bigint").alias("n_sales"),
            safe_div(F.coalesce(F.col(f"l{k}"), F.lit(0)), "l0").alias("share_lines"),
            safe_div(f"s{k}", "s0").alias("share_sales"),
            (F.lit(1.0) - safe_div(f"s{k}", prev)).alias("loss_sales") if k
            else F.lit(None).cast("double").alias("loss_sales"),
        ))
    return agg.select(F.inline(F.array(*rows)))


# ---------------------------------------------------------------- jobs over a table folder

def build_silver_sales(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One clean row per single-dwelling house or flat sale."""
    from .inputs import silver_sales

    return silver_sales(spark, base_dir, s)


def silver_multi_dwelling_sales(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Sales set aside because they hold more than one dwelling."""
    from .inputs import silver_steps

    return silver_steps(spark, base_dir, s).multi_dwelling.select(
        "id_mutation", "code_commune", "valeur_fonciere", "nb_logements", "nb_maisons",
        "nb_appartements", "nb_parcelles", "surface_bati", "nb_pieces")


def silver_loss_journal(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Lines and sales left after each cleaning step."""
    from .inputs import silver_steps

    return loss_journal(silver_steps(spark, base_dir, s))


def write_silver(stages: SilverStages, out_dir: str) -> dict:
    """Write silver (ZSTD Parquet), the multi-dwelling side table and the loss journal.

    Returns a small report with the number of neutralised room counts, gathered with
    an observation while silver is written (no extra pass).
    """
    from pyspark.sql import Observation

    obs = Observation("silver")
    neutralised = rooms_neutralised(stages.coherent, stages.settings)
    coherent = stages.coherent.observe(
        obs, F.count(F.lit(1)).alias("n_silver"),
        F.count_if(F.coalesce(neutralised, F.lit(False))).alias("n_rooms_neutralised"))
    silver = coherent.withColumn(
        "nb_pieces", F.when(F.coalesce(neutralised, F.lit(False)), F.lit(None).cast("double"))
        .otherwise(F.col("nb_pieces"))).select(*SILVER_COLUMNS)
    out = out_dir.rstrip("/")
    silver.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/silver")
    report = dict(obs.get)
    stages.multi_dwelling.write.mode("overwrite").option("compression", "zstd").parquet(
        f"{out}/silver_multi_dwelling")
    loss_journal(stages).coalesce(1).write.mode("overwrite").json(f"{out}/silver_loss_journal")
    return report
