"""Shared inputs of the jobs, built from a folder of source tables.

Silver and gold are the two tables most jobs start from. Like written tables of a
scheduled pipeline, they are materialised once per Spark application, input folder
and configuration (Parquet in the shared checkpoint folder), and every job reads them
back with column pruning and filter pushdown instead of re-running the cleaning.
Call ``clear_cache`` after the source files change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from ..settings import DEFAULT, Settings
from ..sources.tables import deed_lines, read_table
from . import gold, silver

_TABLES: dict[tuple, DataFrame] = {}


def _memo(spark: SparkSession, name: str, base_dir: str, s: Settings, build: Callable[[], DataFrame]) -> DataFrame:
    key = (spark.sparkContext.applicationId, name, base_dir.rstrip("/"), s.config_hash())
    if key not in _TABLES:
        _TABLES[key] = materialize(build(), name)
    return _TABLES[key]


def clear_cache() -> None:
    _TABLES.clear()


def silver_steps(spark: SparkSession, base_dir: str, s: Settings = DEFAULT) -> silver.SilverStages:
    """Every cleaning step, over sales folded from the raw lines once per application."""
    return silver.stages_of_sales(
        _memo(spark, "sales", base_dir, s, lambda: silver.sale_table(deed_lines(spark, base_dir), s)), s)


def silver_sales(spark: SparkSession, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One clean row per single-dwelling sale (silver)."""
    return _memo(spark, "silver", base_dir, s, lambda: silver_steps(spark, base_dir, s).silver)


def gold_sales(spark: SparkSession, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Silver rows kept by the price rules, with price per m² and calendar columns."""
    return _memo(spark, "gold_sales", base_dir, s,
                 lambda: gold.outlier_filter(silver_sales(spark, base_dir, s), s))


def gold_market(spark: SparkSession, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Gold sales with trailing market features and the reference price."""
    return _memo(spark, "gold_market", base_dir, s,
                 lambda: gold.reference_price(gold.trailing_features(gold_sales(spark, base_dir, s), s), s))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
