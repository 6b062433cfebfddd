"""Conformal corrections equal the order statistic taken from sorted scores."""

import math
import random

import pytest

from cadastra.plans.model import conformal_corrections


def test_corrections_match_sorted_scores(spark):
    rnd = random.Random(5)
    rows = []
    for classe, n in (("a", 1), ("b", 2), ("c", 7), ("d", 40)):
        for i in range(n):
            y = rnd.uniform(1000, 9000)
            pred = math.log(y) + rnd.choice([-0.3, -0.1, 0.0, 0.1, 0.3])  # repeated offsets give tied scores
            rows.append((f"{classe}{i}", classe, y, pred - 0.1, pred + 0.1))
    df = spark.createDataFrame(rows, "id_mutation string, classe string, prix_m2 double, bas double, haut double")
    got = {r.classe: r for r in conformal_corrections(df, 0.85).collect()}
    for classe in "abcd":
        scores = sorted(max(b - math.log(y), math.log(y) - h) for _, c, y, b, h in rows if c == classe)
        n = len(scores)
        j = min(math.ceil((n + 1) * 0.85), n)
        assert got[classe].n == n
        assert got[classe].correction == pytest.approx(round(scores[j - 1], 5), abs=1e-9)
