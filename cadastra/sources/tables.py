"""Readers of the source tables (Parquet) and of the raw delimited register files.

Identifiers stay text everywhere (leading zeros, codes such as ``2A``); numbers and
dates are converted with ``try_cast`` so a malformed value becomes NULL instead of
failing the job.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the public sales register lines, in file order, with their forced types.
DEED_LINE_TYPES: dict[str, T.DataType] = {
    "id_mutation": T.StringType(),
    "date_mutation": T.DateType(),
    "numero_disposition": T.StringType(),
    "nature_mutation": T.StringType(),
    "valeur_fonciere": T.DoubleType(),
    "adresse_numero": T.StringType(),
    "adresse_suffixe": T.StringType(),
    "adresse_nom_voie": T.StringType(),
    "adresse_code_voie": T.StringType(),
    "code_postal": T.StringType(),
    "code_commune": T.StringType(),
    "nom_commune": T.StringType(),
    "code_departement": T.StringType(),
    "id_parcelle": T.StringType(),
    "lot1_numero": T.StringType(),
    "lot1_surface_carrez": T.DoubleType(),
    "nombre_lots": T.IntegerType(),
    "code_type_local": T.StringType(),
    "type_local": T.StringType(),
    "surface_reelle_bati": T.DoubleType(),
    "nombre_pieces_principales": T.DoubleType(),
    "surface_terrain": T.DoubleType(),
    "longitude": T.DoubleType(),
    "latitude": T.DoubleType(),
    "source_file": T.StringType(),
}

DEED_LINE_COLUMNS = list(DEED_LINE_TYPES)
DEED_LINE_CONTENT = [c for c in DEED_LINE_COLUMNS if c != "source_file"]

ENERGY_CERT_COLUMNS = [
    "numero_dpe", "etiquette_dpe", "etiquette_ges", "surface_habitable_logement",
    "date_etablissement_dpe", "type_batiment", "annee_construction", "deperditions_enveloppe",
    "type_generateur_chauffage_principal", "adresse_ban", "code_postal_ban", "nom_commune_ban",
]
TRACT_INCOME_COLUMNS = ["iris", "disp_med21"]
TRACT_HOUSING_COLUMNS = ["iris", "p21_log", "p21_appart", "p21_rp", "p21_rp_prop"]
BLDG_LINK_COLUMNS = ["batiment_groupe_id", "parcelle_id"]
BLDG_GROUP_COLUMNS = [
    "batiment_groupe_id", "nb_niveau", "annee_construction", "nb_log", "mat_mur_txt",
    "max_hauteur", "distance_batiment_historique_plus_proche", "nb_log_rpls",
    "quartier_prioritaire",
]

# Types of the sources that gold can do without.
OPTIONAL_SOURCES: dict[str, str] = {
    "energy_certs": "numero_dpe string, etiquette_dpe string, etiquette_ges string, surface_habitable_logement double, "
                    "date_etablissement_dpe string, type_batiment string, annee_construction int, "
                    "deperditions_enveloppe double, type_generateur_chauffage_principal string, adresse_ban string, "
                    "code_postal_ban string, nom_commune_ban string",
    "tract_shapes": "code_iris string, nom_iris string, ring array<struct<x:double,y:double>>",
    "tract_income": "iris string, disp_med21 string",
    "tract_housing": "iris string, p21_log string, p21_appart string, p21_rp string, p21_rp_prop string",
    "bldg_links": "batiment_groupe_id string, parcelle_id string",
    "bldg_groups": "batiment_groupe_id string, nb_niveau string, annee_construction string, nb_log string, "
                   "mat_mur_txt string, max_hauteur string, distance_batiment_historique_plus_proche string, "
                   "nb_log_rpls string, quartier_prioritaire boolean",
}

# Expected columns of each source, used by the schema-drift report.
EXPECTED_COLUMNS: dict[str, list[str]] = {
    "deed_lines": DEED_LINE_COLUMNS,
    "energy_certs": ENERGY_CERT_COLUMNS,
    "tract_income": TRACT_INCOME_COLUMNS,
    "tract_housing": TRACT_HOUSING_COLUMNS,
    "bldg_links": BLDG_LINK_COLUMNS,
    "bldg_groups": BLDG_GROUP_COLUMNS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet source table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_or_empty(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """An optional source table, or an empty one with its columns when the folder doesn't hold it."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OPTIONAL_SOURCES[name])


def deed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deed_lines")


def all_text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def force_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Convert text columns to their declared types; unparsable values become NULL.

    Columns missing from ``df`` are added as typed NULLs so every vintage yields the
    same schema.
    """
    cols: list[Column] = []
    for name, dtype in types.items():
        if name in df.columns:
            c = F.col(name)
            if not isinstance(dtype, T.StringType):
                c = F.expr(f"try_cast(`{name}` as {dtype.simpleString()})")
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def first_line(content: bytes) -> str:
    """First line of a text file, gzip or plain, from its first bytes."""
    start = zlib.decompressobj(47).decompress(content) if content[:2] == b"\x1f\x8b" else content
    return start.split(b"\n", 1)[0].decode("utf-8-sig", "replace").rstrip("\r")


def describe_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Size, SHA-256 and header line of files, read by the executors: ``path, size, sha256, header``."""
    @F.pandas_udf(T.StringType())
    def header(starts: pd.Series) -> pd.Series:
        return starts.map(first_line)

    return spark.read.format("binaryFile").load(paths).select(
        "path", F.col("length").alias("size"), F.sha2("content", 256).alias("sha256"),
        header(F.substring("content", 1, 1 << 16)).alias("header"))


def read_register_csv(spark: SparkSession, paths: list[str] | str, sep: str = ",", typed: bool = True,
                      headers: dict[str, str] | None = None) -> DataFrame:
    """Read raw register files (``.csv`` or ``.csv.gz``, header line) as all-text columns.

    Files of different vintages may carry different column sets. Files with the same header
    share one scan, and the scans are unioned by column name. ``headers`` gives the header
    line of each path where it is known already. The file path is kept in ``source_file``.
    """
    if isinstance(paths, str):
        paths = [paths]
    if headers is None:
        headers = {r.path: r.header for r in describe_files(spark, paths).select("path", "header").collect()}
    alike: dict[str, list[str]] = {}
    for path, line in headers.items():
        alike.setdefault(line, []).append(path)
    out = None
    for line, group in sorted(alike.items()):
        columns = [name.strip().strip('"') for name in line.split(sep)]
        lines = (spark.read.option("header", True).option("sep", sep).schema(all_text_schema(columns)).csv(sorted(group))
                 .withColumn("source_file", F.col("_metadata.file_path")))
        out = lines if out is None else out.unionByName(lines, allowMissingColumns=True)
    # typed=False keeps every value as written, for diagnosing a source format
    return force_types(out, DEED_LINE_TYPES) if typed else out


def ring_column(df: DataFrame) -> str:
    """Name of the polygon column, found by its type (array of struct with x and y)."""
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
            names = {x.name for x in t.elementType.fields}
            if {"x", "y"} <= names:
                return f.name
    raise ValueError("no polygon column (array<struct<x, y>>) in the zone source")


def rename_with_aliases(df: DataFrame, aliases: dict[str, str], required: list[str] = ()) -> DataFrame:
    """Rename columns with an alias map and check that the required columns are present."""
    out = df.withColumnsRenamed({k: v for k, v in aliases.items() if k in df.columns})
    missing = sorted(set(required) - set(out.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return out


def read_semicolon_text(spark: SparkSession, paths: list[str] | str, encoding: str = "UTF-8") -> DataFrame:
    """Read ';'-separated files with a header as all-text columns (decimal commas kept as text).

    Used for tract statistics, building-register extracts and rent references; numbers
    are parsed afterwards with ``functions.numeric.comma_decimal`` / ``try_double``.
    A glob or several folders are read in one scan; columns are matched by name.
    """
    if isinstance(paths, str):
        paths = [paths]
    frames = []
    for p in paths:
        header = (spark.read.option("header", True).option("sep", ";").option("encoding", encoding)
                  .csv(p).columns)
        frames.append(spark.read.option("header", True).option("sep", ";").option("encoding", encoding)
                      .schema(all_text_schema(header)).csv(p))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_rent_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reference-rent file (';', decimal comma, Windows-1252) with normalised column names."""
    # Windows-1252 is outside Spark's default charset list; allow the JVM's full list.
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = read_semicolon_text(spark, path, encoding="windows-1252")
    names = {c: c.strip().lower().replace(".", "_") for c in raw.columns}
    return raw.withColumnsRenamed(names)


def read_index_xml(spark: SparkSession, path: str) -> DataFrame:
    """Quarterly price-index feed (SDMX XML): one row per observation of each series.

    Each ``<Series>`` element carries its key attributes; its ``<Obs>`` children carry
    ``TIME_PERIOD`` and ``OBS_VALUE``. Attributes are read as text.
    """
    series = (spark.read.format("xml").option("rowTag", "Series").option("attributePrefix", "")
              .option("inferSchema", False).load(path))
    obs = series.withColumn("o", F.explode_outer("Obs")).drop("Obs")
    keys = [c for c in obs.columns if c != "o"]
    return obs.select(*keys, F.col("o.TIME_PERIOD").alias("periode"), F.col("o.OBS_VALUE").alias("obs_value"))


def read_gold(spark: SparkSession, path: str, years: list[int] | None = None) -> DataFrame:
    """Gold written partitioned by year; a year filter prunes the partitions read."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    return df.where(F.col("annee").isin(years)) if years else df
