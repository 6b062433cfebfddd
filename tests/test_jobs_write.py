"""Jobs with side effects: written tables, reports, and the failing quality gate."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cadastra.plans import gold_build, quality, silver
from cadastra.sources.tables import deed_lines


def test_silver_write_and_journal(spark, sf001):
    out = tempfile.mkdtemp(prefix="cadastra-silver-")
    st = silver.silver_stages(deed_lines(spark, sf001))
    report = silver.write_silver(st, out)
    back = spark.read.parquet(f"{out}/silver")
    assert back.count() == report["n_silver"] == st.silver.count()
    assert report["n_rooms_neutralised"] == back.where(F.col("nb_pieces").isNull()).count() - \
        st.coherent.where(F.col("nb_pieces").isNull()).count()
    journal = spark.read.json(f"{out}/silver_loss_journal").orderBy("step").collect()
    assert [r.step for r in journal] == list(range(10))


def test_gold_written_by_year(spark, sf001):
    out = tempfile.mkdtemp(prefix="cadastra-gold-")
    summary = gold_build.write_gold(spark, sf001, out)
    years = sorted(d for d in os.listdir(f"{out}/gold") if d.startswith("annee="))
    assert years and summary["n_final"] == spark.read.parquet(f"{out}/gold").count()
    assert len(spark.read.parquet(f"{out}/gold").columns) == len(gold_build.GOLD_COLUMNS)


def test_quality_gate_fails_on_injected_defects(spark, sf001):
    from cadastra.plans.inputs import gold_market

    g = gold_market(spark, sf001)
    # an invented duplicate sale and an impossible surface, made up for the test
    dup = g.limit(1)
    bad = g.limit(1).withColumn("id_mutation", F.lit("INVENTED-1")).withColumn("surface_bati", F.lit(2.0))
    report = quality.quality_report(g.unionByName(dup).unionByName(bad), deed_lines(spark, sf001))
    failed = {r.check_name for r in report.where(~F.col("passed")).collect()}
    assert {"id_unique", "surface_min"} <= failed
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(report)
