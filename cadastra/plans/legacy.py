"""Older pipe-delimited yearly feed: typing, region filter, address, de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import comma_decimal, round_half_up
from ..functions.text import collapse_spaces
from ..operators.ranking import global_row_number
from ..settings import DEFAULT, Settings
from ..sources.tables import all_text_schema
from .inputs import table

LEGACY_COLUMNS = ["no_voie", "btq", "type_de_voie", "voie", "code_postal", "commune", "type_local",
                  "surface_reelle_bati", "valeur_fonciere", "date_mutation"]
# Header names of the yearly text files, mapped to column names.
LEGACY_HEADERS = {
    "No voie": "no_voie", "B/T/Q": "btq", "Type de voie": "type_de_voie", "Voie": "voie",
    "Code postal": "code_postal", "Commune": "commune", "Type local": "type_local",
    "Surface reelle bati": "surface_reelle_bati", "Valeur fonciere": "valeur_fonciere",
    "Date mutation": "date_mutation",
}


def read_legacy_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the '|'-separated yearly files as text, keeping the known columns."""
    raw = (spark.read.option("header", True).option("sep", "|").option("encoding", "UTF-8")
           .csv(paths).withColumn("source_file", F.col("_metadata.file_path")))
    cols = [F.col(f"`{h}`").alias(c) for h, c in LEGACY_HEADERS.items() if h in raw.columns]
    return raw.select("source_file", *cols)


def clean_legacy(rows: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    price = comma_decimal("valeur_fonciere")
    surface = comma_decimal("surface_reelle_bati")
    date = F.try_to_date(F.when(F.trim("date_mutation").rlike(r"^\d{2}/\d{2}/\d{4}$"), F.trim("date_mutation")),
                     "dd/MM/yyyy")
    cp = F.trim(F.col("code_postal"))
    parts = [F.when(F.trim(F.col(c)) != "", F.trim(F.col(c))) for c in
             ("no_voie", "btq", "type_de_voie", "voie", "code_postal", "commune")]
    typed = rows.select(
        collapse_spaces(F.concat_ws(" ", *parts)).alias("adresse"), cp.alias("code_postal"), "commune",
        "type_local", surface.alias("surface"), price.alias("valeur_fonciere"), date.alias("date_mutation"))
    kept = typed.where((F.col("valeur_fonciere") > 0) & (F.col("surface") > 0)
                       & F.col("code_postal").rlike(r"^\d{5}$")
                       & F.substring("code_postal", 1, 2).isin(list(s.departements)))
    dedup = kept.groupBy("adresse", "date_mutation", "valeur_fonciere").agg(
        F.min(F.struct("surface", "type_local", "code_postal", "commune")).alias("r"))
    out = dedup.select("adresse", F.col("r.code_postal").alias("code_postal"), F.col("r.commune").alias("commune"),
                       F.col("r.type_local").alias("type_local"), F.col("r.surface").alias("surface"),
                       "valeur_fonciere", "date_mutation",
                       round_half_up(F.col("valeur_fonciere") / F.col("r.surface"), 2).alias("prix_m2"))
    numbered = global_row_number(out, ["date_mutation", "adresse", "valeur_fonciere", "surface"])
    return numbered.select("row_id", "adresse", "code_postal", "commune", "type_local", "surface",
                           "valeur_fonciere", "date_mutation", "prix_m2")


def legacy_feed_clean(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Typed, de-duplicated sales of the older feed with price per m²."""
    return clean_legacy(table(spark, base_dir, "legacy_deeds"), s)


def legacy_text_schema():
    return all_text_schema(["source_file", *LEGACY_COLUMNS])
