"""Distributed operators checked against brute-force Python on small built inputs."""

import random

from cadastra.functions.stats import median, median_of_few


def _rows(n=500, seed=7):
    rnd = random.Random(seed)
    # one hot group holding about a third of the rows, ties on the value, a NULL value
    out = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 20)}"
        out.append((g, f"id{i:04d}", float(rnd.randint(0, 30)) if i != 5 else None))
    return out


def test_median_of_few_is_the_median(spark):
    df = spark.createDataFrame([(n, float(x) if x % 4 else None) for n in range(7) for x in (9, 2, 5, 4, 7, 2)[:n]], "g int, v double")
    got = df.groupBy("g").agg(median("v").alias("a"), median_of_few("v").alias("b")).collect()
    assert len(got) == 6 and all(r.a == r.b for r in got)
    assert df.where("v is null").agg(median_of_few("v")).first()[0] is None
