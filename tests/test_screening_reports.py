"""Loan scenarios and raw-data reports against plain restatements of their rules."""

import math
from collections import Counter

import pytest

from cadastra.functions.numeric import plain_text
from cadastra.plans import explore, gold_build
from cadastra.plans.inputs import silver_steps

RATES = {15: 0.0295, 20: 0.031, 25: 0.033}


def monthly(capital, rate, years):
    i = rate / 12
    return 0.0 if capital <= 0 else capital * i / (1 - (1 + i) ** (-12 * years)) + capital * 0.0034 / 12


def income(a):
    return (a.revenus_nets_mensuels or 0) + 0.7 * (a.autres_revenus_mensuels or 0)


def debt(a, instalment, charges):
    return (instalment + charges) / income(a) if income(a) > 0 else 1.0


def test_rejected_sales_are_traced_to_their_lines(spark, sf001):
    steps = silver_steps(spark, sf001)
    kept = {r.id_mutation for r in steps.coherent.select("id_mutation").collect()}
    rejected = {r.id_mutation: not (41 <= r.latitude <= 51.5 and -5.5 <= r.longitude <= 9.8)
                for r in steps.located.collect() if r.id_mutation not in kept}
    lines = spark.read.parquet(f"{sf001}/deed_lines.parquet").select("id_mutation", "valeur_fonciere").collect()
    got = gold_build.raw_line_trace(spark, sf001).collect()
    assert rejected and Counter(r.id_mutation for r in got) == Counter(r.id_mutation for r in lines if r.id_mutation in rejected)
    assert all(r.rejet == ("hors_bornes" if rejected[r.id_mutation] else "hors_departement") for r in got)
    assert sorted(map(float, (r.valeur_fonciere for r in got))) == sorted(r.valeur_fonciere for r in lines if r.id_mutation in rejected)


def test_numbers_as_plain_text(spark):
    values = [0.0, 0.0005, -0.00012, 12.5, 105090000.0, 1234567890.25, None]
    got = [r.t for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_text("v").alias("t")).collect()]
    assert got == ["0.0", "0.0005", "-0.00012", "12.5", "105090000.0", "1234567890.25", None]


def test_most_extreme_outliers(spark, sf001):
    got = explore.outlier_strategy_drops(spark, sf001, low=0.6, high=1.7).collect()
    size = [abs(math.log(r.ratio)) for r in got]
    assert len(got) == 10 and size == sorted(size, reverse=True)
    assert all(r.ratio == pytest.approx(r.prix_m2 / r.mediane_reference) and not 0.6 <= r.ratio <= 1.7 for r in got)
