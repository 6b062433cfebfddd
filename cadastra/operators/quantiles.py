"""Exact quantiles per group without gathering a group's values into one task.

Spark's exact ``percentile`` merges, for each group, a map of all its distinct values in
a single task. When one group holds a large share of the data (a département, a big
city's commune) that task holds the whole group. This operator keeps every step
distributed:

1. a mergeable sketch per group gives its row count and ``buckets - 1`` approximate cut
   points (bounded memory per group, combined map-side);
2. each value falls into the bucket between two cut points; bucket sizes and their
   prefix sums (at most ``buckets`` rows per group) locate the bucket holding each order
   statistic a quantile needs, and its rank inside that bucket;
3. only the rows of those buckets are ranked, in windows per (group, bucket) holding
   about ``n / buckets`` rows each;
4. the two order statistics around each quantile are interpolated linearly
   (``quantile_cont`` definition: position p·(n-1)).

The join of values with their group's cut points has one cut row per group, so adaptive
execution splits a hot group's partition (skew join) instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Largest group whose exact quantiles may be merged in one task (its value -> count map
# then holds at most this many entries).
MAX_VALUES_IN_TASK = 1_000_000


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    count_col: str | None = None, buckets: int = 64, accuracy: int = 10000,
                    max_in_task: int | None = MAX_VALUES_IN_TASK) -> DataFrame:
    """One row per group of ``keys``: exact interpolated quantiles named as in ``probs``.

    NULL values are ignored; groups without values are absent. With no keys the whole
    input is one group. When ``max_in_task`` is set, sizes are checked first (the input's
    row count, then if needed the largest group's) and, if no group exceeds it, Spark's
    exact ``percentile`` computes the result directly; larger groups take the
    distributed path.
    """
    k = list(keys) or ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    v = base.select(*k, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if max_in_task is not None:
        # a narrow count first (no shuffle): when the whole input fits, so does every group
        small = v.count() <= max_in_task
        if not small:
            biggest = v.groupBy(*k).count().agg(F.max("count")).first()[0]
            small = biggest is None or biggest <= max_in_task
        if small:
            names = list(probs)
            a = v.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"),
                                  F.percentile("_v", F.array(*[F.lit(float(probs[n])) for n in names])).alias("_q"))
            cols = [*k, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]]
            if count_col:
                cols.append(F.col("_n").alias(count_col))
            out = a.select(*cols)
            return out if keys else out.drop("_all")
    grid = [i / buckets for i in range(1, buckets)]
    sketch = v.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"),
                               F.percentile_approx("_v", grid, accuracy).alias("_cuts"))
    # bucket = number of cut points strictly below the value: non-decreasing in the value
    vb = v.join(sketch.select(*k, "_cuts"), k).select(
        *k, "_v", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_b"))
    sizes = vb.groupBy(*k, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*k).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
    wanted = F.array(*[F.struct(F.lit(name).alias("q"), F.lit(float(p)).alias("p")) for name, p in probs.items()])
    # order statistics needed by every quantile: floor and ceiling of p·(n-1)
    targets = (sketch.select(*k, "_n", F.explode(wanted).alias("t"))
               .select(*k, "_n", F.col("t.q").alias("_q"), (F.col("t.p") * (F.col("_n") - 1)).alias("_pos"))
               .select(*k, "_q", "_pos", F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_r")))
    located = (targets.join(starts, k)
               .where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_start") + F.col("_bn")))
               .select(*k, "_b", "_q", "_pos", "_r", (F.col("_r") - F.col("_start")).alias("_local")))
    needed = located.select(*k, "_b").distinct()
    ranked = (vb.join(needed, k + ["_b"], "left_semi")
              .withColumn("_local", F.row_number().over(Window.partitionBy(*k, "_b").orderBy("_v")) - 1))
    picked = located.join(ranked, k + ["_b", "_local"]).select(*k, "_q", "_pos", "_r", "_v")
    per_q = picked.groupBy(*k, "_q").agg(
        F.first("_pos").alias("_pos"),
        F.min_by("_v", "_r").alias("_lo"), F.max_by("_v", "_r").alias("_hi"))
    interp = per_q.withColumn("_val", F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
    out = interp.groupBy(*k).agg(*[F.max(F.when(F.col("_q") == name, F.col("_val"))).alias(name) for name in probs])
    if count_col:
        out = out.join(sketch.select(*k, F.col("_n").alias(count_col)), k)
    return out if keys else out.drop("_all")


def exact_medians(df: DataFrame, keys: list[str], columns: dict[str, str], **kw) -> DataFrame:
    """Exact medians of several columns per group in one pass: ``{output name: column}``.

    The columns are stacked as (measure, value) rows so a single quantile computation
    serves all of them, then pivoted back to one column each.
    """
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_m"), F.col(col).cast("double").alias("_val")) for name, col in columns.items()
    ])).alias("_x")).select(*keys, "_x._m", "_x._val")
    q = exact_quantiles(stacked, list(keys) + ["_m"], "_val", {"_med": 0.5}, **kw)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("_m") == name, F.col("_med"))).alias(name) for name in columns])
