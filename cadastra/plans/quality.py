"""Quality gate of the gold table.

Every row-level and table-level check is computed in a single aggregate over gold (plus
one over the raw lines for the conservation rate); the checks are then unpivoted to one
row each. ``enforce`` raises when a check fails so a scheduled run stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import plain_text, safe_div
from ..operators.quantiles import exact_quantiles
from ..operators.combine import union_all
from ..settings import DEFAULT, Settings
from ..sources.tables import deed_lines


class QualityGateFailed(RuntimeError):
    pass


def _row_checks(s: Settings) -> dict:
    lo, hi = s.prix_m2_bounds
    return {
        "prix_m2_range": ~F.coalesce(F.col("prix_m2").between(lo, hi), F.lit(False)),
        "surface_min": ~F.coalesce(F.col("surface_bati") >= s.min_surface, F.lit(False)),
        "rooms_coherent": F.coalesce(safe_div("surface_bati", "nb_pieces") < s.min_m2_per_room, F.lit(False)),
        "prix_m2_recomputed": F.coalesce(
            F.abs(safe_div("valeur_fonciere", "surface_bati") - F.col("prix_m2")) >= 0.01, F.lit(False)),
    }


def _whole_median(gold: DataFrame):
    m = exact_quantiles(gold, [], "prix_m2", {"m": 0.5}).first()  # one number
    return m["m"] if m else None


def quality_report(gold: DataFrame, lines: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per declared check with the number of failing rows and the verdict."""
    rc = _row_checks(s)
    deps, years = list(s.departements), list(s.vintages)
    g = gold.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_mutation").alias("ids"),
        F.avg(F.col("prix_m2_reference_12m").isNull().cast("double")).alias("null_ref"),
        F.count_distinct(F.when(F.col("code_departement").isin(deps), F.col("code_departement"))).alias("deps"),
        F.count_distinct(F.when(F.col("annee").isin(years), F.col("annee"))).alias("years"),
        F.lit(_whole_median(gold)).cast("double").alias("med"),
        *[F.count_if(c).alias(f"f_{k}") for k, c in rc.items()],
        F.lit(None).cast("bigint").alias("sales0"))
    l0 = lines.agg(*[F.lit(None).alias(c) for c in g.columns if c != "sales0"],
                   F.count_distinct("id_mutation").alias("sales0"))
    t = union_all([g, l0.select(*g.columns)]).agg(*[F.max(c).alias(c) for c in g.columns])

    def table_check(name, ok):
        return F.struct(F.lit(name).alias("check_name"),
                        F.when(ok, 0).otherwise(1).cast("bigint").alias("n_failing"),
                        F.coalesce(ok, F.lit(False)).alias("passed"))

    def row_check(name):
        n = F.col(f"f_{name}").cast("bigint")
        return F.struct(F.lit(name).alias("check_name"), n.alias("n_failing"), (n == 0).alias("passed"))

    dup = (F.col("rows") - F.col("ids")).cast("bigint")
    checks = [
        table_check("rows_ge_1000", F.col("rows") > 1000),
        F.struct(F.lit("id_unique").alias("check_name"), dup.alias("n_failing"), (dup == 0).alias("passed")),
        row_check("prix_m2_range"),
        row_check("surface_min"),
        table_check("reference_null_rate", F.col("null_ref") <= 0.02),
        table_check("conservation", safe_div("rows", "sales0") >= 0.40),
        table_check("departements_present", F.col("deps") == len(deps)),
        table_check("vintages_present", F.col("years") == len(years)),
        table_check("median_plausible", F.col("med").between(1000, 20000)),
        row_check("rooms_coherent"),
        row_check("prix_m2_recomputed"),
    ]
    return t.select(F.inline(F.array(*checks)))


# Declared column rules of gold. Value and coherence rules let NULL pass.
NOT_NULL = ["id_mutation", "date_mutation", "mois", "trimestre", "mois_index", "code_departement", "code_commune", "nom_commune",
            "latitude", "longitude", "code_type_local", "type_local", "surface_bati", "valeur_fonciere", "prix_m2",
            "source_reference_prix"]
# column -> (least, greatest), bounds included
RANGES = {"mois": (1, 12), "trimestre": (1, 4), "surface_bati": (9, None), "nb_pieces": (0, 100), "surface_terrain": (0, None),
          "latitude": (41, 51.5), "longitude": (-5.5, 9.8), "prix_m2": (300, 30000), "prix_m2_reference_12m": (300, 30000),
          "zone_part_dpe_fg": (0, 1), "part_logements_collectifs_iris": (0, 1), "part_proprietaires_iris": (0, 1)}
PATTERNS = {"code_departement": r"^(\d{2}|2A|2B|\d{3})$", "code_commune": r"^.{5}$"}
MEMBERS = {"code_type_local": ["1", "2"], "type_local": ["Maison", "Appartement"], "dpe_classe": list("ABCDEFG"),
           "source_reference_prix": ["commune", "departement"]}


def column_rules(s: Settings = DEFAULT) -> list[tuple[str, str, Column]]:
    """(rule, column, whether a row fails) of every declared rule but uniqueness."""
    rules = [("non_nul", c, F.col(c).isNull()) for c in NOT_NULL]
    for c, (low, high) in RANGES.items():
        rules.append(("valeur", c, (F.col(c) < low) | (F.col(c) > high) if high is not None else F.col(c) < low))
    rules += [("valeur", c, ~F.col(c).rlike(pattern)) for c, pattern in PATTERNS.items()]
    rules += [("valeur", c, ~F.col(c).isin(known)) for c, known in MEMBERS.items()]
    rules.append(("valeur", "valeur_fonciere", F.col("valeur_fonciere") <= 0))
    rules.append(("coherence", "nb_pieces", (F.col("nb_pieces") > 0) & (safe_div("surface_bati", "nb_pieces") < s.min_m2_per_room)))
    rules.append(("coherence", "prix_m2", F.abs(safe_div("valeur_fonciere", "surface_bati") - F.col("prix_m2")) > 0.01))
    return rules


def column_violations(gold: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Failing rows of every declared rule, with the smallest failing sale as an example.

    All rules are counted in one pass; only uniqueness groups the sales by id.
    """
    numbers = {f.name for f in gold.schema.fields if f.dataType.typeName() in ("double", "float")}
    rules = column_rules(s)
    counted = gold.agg(*[F.struct(
        F.count_if(fails).alias("n"),
        F.min(F.when(fails & F.col("id_mutation").isNotNull(), F.struct(
            "id_mutation", (plain_text(c) if c in numbers else F.col(c).cast("string")).alias("valeur")))).alias("exemple")
    ).alias(f"r{i}") for i, (_, c, fails) in enumerate(rules)])
    found = counted.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("regle"), F.lit(c).alias("colonne"), F.col(f"r{i}.n").alias("n_violations"),
                 F.col(f"r{i}.exemple.id_mutation").alias("exemple_id"), F.col(f"r{i}.exemple.valeur").alias("exemple_valeur"))
        for i, (rule, c, _) in enumerate(rules)])))
    repeated = gold.where(F.col("id_mutation").isNotNull()).groupBy("id_mutation").agg((F.count(F.lit(1)) - 1).alias("more")).where(
        F.col("more") > 0).agg(F.coalesce(F.sum("more"), F.lit(0)).alias("n"), F.min("id_mutation").alias("id"))
    return found.unionByName(repeated.select(
        F.lit("unique").alias("regle"), F.lit("id_mutation").alias("colonne"), F.col("n").cast("bigint").alias("n_violations"),
        F.col("id").alias("exemple_id"), F.col("id").alias("exemple_valeur")))


def quality_violations(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Every gold row against the declared column rules: one row per rule and column, also when nothing fails."""
    from .gold_build import gold_full

    return column_violations(gold_full(spark, base_dir, s), s)


def worst_violations(gold: DataFrame, report: DataFrame, s: Settings = DEFAULT, limit: int = 20) -> DataFrame:
    """Up to ``limit`` failed rules of columns and checks of the whole table, those with most failing rows first."""
    columns = column_violations(gold, s).where(F.col("n_violations") > 0)
    checks = report.where(~F.col("passed")).select(
        F.lit("table").alias("regle"), F.col("check_name").alias("colonne"), F.col("n_failing").alias("n_violations"),
        F.lit(None).cast("string").alias("exemple_id"), F.lit(None).cast("string").alias("exemple_valeur"))
    return columns.unionByName(checks).orderBy(F.desc("n_violations"), "regle", "colonne").limit(limit)


def enforce(report: DataFrame) -> None:
    """Raise ``QualityGateFailed`` when any check of ``report`` failed."""
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise QualityGateFailed("quality checks failed: " + ", ".join(sorted(failed)))


def gold_quality_gate(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Gold checks as a report (one row per check)."""
    from .inputs import gold_market

    return quality_report(gold_market(spark, base_dir, s), deed_lines(spark, base_dir), s)


def run_quality_gate(spark, base_dir: str, out_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Write the report and its violations as JSON, then fail when a check fails."""
    from .gold_build import gold_full

    g = gold_full(spark, base_dir, s)
    report = quality_report(g, deed_lines(spark, base_dir), s)
    report.coalesce(1).write.mode("overwrite").json(f"{out_dir.rstrip('/')}/quality_report")
    worst_violations(g, report, s).coalesce(1).write.mode("overwrite").json(
        f"{out_dir.rstrip('/')}/quality_violations")
    enforce(report)
    return report
