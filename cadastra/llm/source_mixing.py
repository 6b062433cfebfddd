"""Interleaving of sources so that every stretch of the output keeps the target weights.

Each source's documents are laid end to end and cut into blocks of equal size. One cycle of
``slots`` output slots is shared out by weight. Block j of a source with n slots in the cycle
may start at slot floor(j·slots/n) and is due by ceil((j+1)·slots/n); the eligible block
with the earliest deadline always goes next. With these proportionate-fair windows no source
is ever a whole block ahead of or behind its share. Documents are never cut: one that is longer
than a block is laid down whole where it starts, so its source may run ahead by its length. The cycle repeats, so a block's slot
follows from its number alone and the schedule stays small whatever the amount of data.

A source with more text than its weight can use has a surplus, marked ``in_mix = false``.

Edge cases: documents without a source form a source of their own; a NULL text has size one;
repeated rows each take their place; an empty table gives an empty result; other columns pass
through, except that existing ``weight``, ``block``, ``slot``, ``start`` and ``in_mix`` are
replaced. A source absent from given weights has weight 0 and is all surplus, without a slot.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDED = ("weight", "block", "slot", "start", "in_mix")
MOST_SHELVES = 4096


def capped_shares(sizes: dict, max_share: float) -> dict:
    """Shares proportional to size, none above ``max_share`` (or an equal split, if that is larger)."""
    limit = max(max_share, 1 / max(1, len(sizes)))
    held: set = set()
    while True:
        rest, left = sum(s for k, s in sizes.items() if k not in held), 1 - limit * len(held)
        shares = {k: limit if k in held else s / rest * left for k, s in sizes.items()}
        over = {k for k, s in shares.items() if s > limit * (1 + 1e-12)}
        if not over:
            return shares
        held |= over


def slots_per_source(weights: dict, slots: int) -> dict:
    """Whole slots of a cycle by largest remainder; every weighted source has at least one."""
    total = sum(weights.values())
    exact = {k: w / total * slots for k, w in weights.items() if w > 0}
    given = {k: max(1, math.floor(x)) for k, x in exact.items()}
    for k in sorted(exact, key=lambda k: (given[k] - exact[k], str(k)))[:max(0, slots - sum(given.values()))]:
        given[k] += 1
    return given


def fair_cycle(given: dict) -> list[tuple]:
    """(source, block, slot) of one cycle: earliest deadline first among the released blocks."""
    slots = sum(given.values())
    waiting = [(0, str(k), i, 0) for i, k in enumerate(given)]  # release, name, source, block
    heapq.heapify(waiting)
    ready, out, names = [], [], list(given)
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, name, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * slots // given[names[i]]), name, i, block))
        _, name, i, block = heapq.heappop(ready)
        out.append((names[i], block, slot))
        if block + 1 < given[names[i]]:
            heapq.heappush(waiting, ((block + 1) * slots // given[names[i]], name, i, block + 1))
    return out


def mix(docs: DataFrame, weights: dict | None = None, max_share: float = 0.25, block_bytes: int = 1 << 16,
        slots: int = 10_000, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with each document's place in the mix.

    ``weights`` maps sources to target weights; without it, sources keep their natural shares
    but none exceeds ``max_share``. Sorting by ``slot`` and ``start`` gives the mixed order; the
    partitions of the result already follow it, but for a few blocks at their borders.
    The number of sources is bounded by what a user can weight: their totals reach the driver.
    """
    spark = docs.sparkSession
    # numbered names can't clash, and columns that the caller drops, such as the text, never move
    held = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    rows = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in held.items()], F.col(source_col).cast("string").alias("source"),
                       (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
                       F.xxhash64(F.col(id_col), F.col(text_col)).alias("place"))
    # running totals in two steps, so that no task orders a whole source
    shelves = min(max(1, docs.count() // 500), MOST_SHELVES)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shelf_sizes = (docs.select(F.col(source_col).cast("string").alias("source"),
                               (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
                               F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(shelves)).alias("shelf"))
                   .groupBy("source", "shelf").agg(F.sum("size").alias("shelf_size")))
    sizes = {r["source"]: r["size"] for r in shelf_sizes.groupBy("source").agg(F.sum("shelf_size").alias("size")).collect()}
    if weights is None:
        weights = capped_shares(sizes, max_share) if sizes else {}
    weights = {k: weights.get(k, 0.0) / (sum(weights.get(s, 0.0) for s in sizes) or 1.0) for k in sizes}
    given = slots_per_source(weights, max(slots, 4 * len(weights)))
    # the longest mix that every weighted source can supply
    length = min((sizes[k] / w for k, w in weights.items() if w > 0), default=0.0)
    sources = spark.createDataFrame(
        [(k, w, given.get(k), math.ceil(w * length * (1 - 1e-12))) for k, w in weights.items()],
        "source string, weight double, per_cycle long, quota long")
    cycle = spark.createDataFrame(fair_cycle(given), "source string, turn long, cycle_slot long")

    before = Window.partitionBy("source").orderBy("shelf").rowsBetween(Window.unboundedPreceding, -1)
    starts = shelf_sizes.select("source", "shelf", F.coalesce(F.sum("shelf_size").over(before), F.lit(0)).alias("shelf_start"))
    # The cycle in which a shelf begins tells where it lies in the mix, whatever the weights: rows
    # move there once, and the windows below find them in place. Sources of weight 0 come last.
    cycles = F.col("shelf_start") / (block_bytes * F.col("per_cycle"))
    starts = _join(starts, F.broadcast(sources.select("source", "per_cycle")), "source").select(
        "source", "shelf", "shelf_start", F.coalesce(cycles, F.lit(math.inf)).alias("lane"))
    rows = _join(rows.withColumn("shelf", F.pmod("place", F.lit(shelves))), F.broadcast(starts), "source", "shelf")  # MOST_SHELVES rows a source
    rows = rows.repartitionByRange(parts, "lane")
    within = Window.partitionBy("source", "shelf", "lane").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = (rows.withColumn("offset", offset).withColumn("start", F.col("shelf_start") + F.col("offset"))
              .withColumn("block", F.floor(F.col("start") / block_bytes)))
    placed = _join(placed, F.broadcast(sources), "source")  # one row per source
    placed = placed.withColumn("turn", F.col("block") % F.col("per_cycle"))
    placed = _join(placed, F.broadcast(cycle), "source", "turn")  # one row per slot of the cycle
    slot = F.floor(F.col("block") / F.col("per_cycle")) * F.lit(sum(given.values())) + F.col("cycle_slot")
    return placed.select(*[F.col(name).alias(c) for c, name in held.items() if c not in ADDED], "weight", "block",
                         slot.alias("slot"), "start", (F.col("start") < F.col("quota")).alias("in_mix"))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join in which NULL keys match each other."""
    right = right.select(*[F.col(c).alias(f"right_{c}") if c in keys else F.col(c) for c in right.columns])
    on = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(right, on, "left").drop(*[f"right_{k}" for k in keys])
