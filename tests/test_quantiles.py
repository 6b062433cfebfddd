"""The distributed exact quantile operator equals Spark's exact percentile."""

import random

import pytest
from pyspark.sql import functions as F

from cadastra.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("buckets", [2, 8, 64])
def test_matches_percentile(spark, buckets):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        # a hot group, many small ones, single-row and two-row groups, ties and NULLs
        g = "hot" if i % 2 == 0 else f"g{i % 40}"
        rows.append((g, float(rnd.randint(0, 50)) if i % 17 else None))
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 3.0), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = {"p0": 0.0, "p01": 0.01, "q1": 0.25, "med": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, count_col="n", buckets=buckets,
                                           max_in_task=None).collect()}
    exp = {r.g: r for r in df.groupBy("g").agg(
        F.count("v").alias("n"),
        F.percentile("v", F.array(*[F.lit(p) for p in probs.values()])).alias("q")).collect() if r.n > 0}
    assert set(got) == set(exp)
    for g, e in exp.items():
        assert got[g].n == e.n
        for i, name in enumerate(probs):
            assert got[g][name] == pytest.approx(e.q[i], abs=1e-9), (g, name)


@pytest.mark.parametrize("max_in_task", [None, 10, 10**6])
def test_whole_table_and_adaptive_path(spark, max_in_task):
    rows = [(float(i % 97),) for i in range(2000)] + [(None,)]
    df = spark.createDataFrame(rows, "v double").repartition(4)
    got = exact_quantiles(df, [], "v", {"t1": 1 / 3, "t2": 2 / 3}, count_col="n", max_in_task=max_in_task).first()
    exp = df.agg(F.percentile("v", F.array(F.lit(1 / 3), F.lit(2 / 3)))).first()[0]
    assert got.n == 2000 and got.t1 == pytest.approx(exp[0]) and got.t2 == pytest.approx(exp[1])


def test_exact_medians_of_several_columns(spark):
    from cadastra.operators.quantiles import exact_medians

    rows = [("a", 1.0, 10.0), ("a", 3.0, None), ("a", 2.0, 30.0), ("b", 5.0, 7.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.mx, r.my) for r in exact_medians(df, ["g"], {"mx": "x", "my": "y"}).collect()}
    assert got == {"a": (2.0, 20.0), "b": (5.0, 7.0)}


def test_bucketed_path_under_heavy_ties(spark):
    # 90 % of the hot group's values are identical: every cut point collapses onto it
    rows = [("hot", 7.0 if i % 10 else float(i)) for i in range(5000)] + [("cold", 1.0), ("cold", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p05": 0.05, "med": 0.5, "p95": 0.95, "p99": 0.99}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, max_in_task=None, buckets=16).collect()}
    exp = {r.g: r.q for r in df.groupBy("g").agg(
        F.percentile("v", F.array(*[F.lit(p) for p in probs.values()])).alias("q")).collect()}
    for g, q in exp.items():
        for i, name in enumerate(probs):
            assert got[g][name] == pytest.approx(q[i])
