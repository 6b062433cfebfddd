"""Exact similarity join of documents on their word shingles, with a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
A document that links with any other shares at least that share of its shingles with it, so
ever smaller sets of documents are searched:

1. A pair of Bloom filters (see ``repeats``) tells which shingles more than one document may
   hold. A document with too few of them links with nothing and is done. Most end here.
2. Documents with equal shingle sets form one class, searched once.
3. Each shingle knows the sizes of the classes that hold it. A class stays only if, for some
   size, enough of its shingles are held by classes of that size.
4. Classes are partitioned into groups of similar ones: several min-hashes propose a leader
   to each class, the one whose shingles are the most common. Thousands of edited copies so
   meet at their original. Verified links are followed to components; each is a group.
5. The token-group matrix lists the groups that hold each shingle among the rarest of a
   member. Two sets can only be similar if the rarest shingles of the larger one (a quarter
   of them at a threshold of 75 %) meet those of the smaller one (a seventh). Only groups
   where this is so are opened, and only the members concerned are compared exactly.

Step 5 finds every link that step 4 missed between groups, so the components are those of
all links.

Edge cases: a NULL or blank text has an empty set and links with nothing; texts with fewer
words than a shingle are one shingle; repeated rows are linked copies; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.components import connected_components
from cadastra.llm.repeats import repeat_filter
from cadastra.session import discard, materialize

MIN_HASHES = 8
BAND = np.log(1.03)  # classes of one size band differ by 3 % at most
_ODD = np.random.default_rng(11).integers(1, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; A-Z are lower-cased."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    total = np.full(len(found) - size + 1, np.uint64(size))
    for i in range(size):
        total += hashes[i:len(found) - size + 1 + i] * _ODD[i]
    return np.unique(total)


def link_documents(docs: DataFrame, percent: int = 75, words: int = 5, filter_megabytes: int = 64,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id its links reach."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def batch_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *[shingles(t.as_py(), words) for t in batch.column(0)]])

    held_twice = spark.sparkContext.broadcast(
        repeat_filter(source.select("text"), batch_hashes, 100 * docs.count(), filter_megabytes, probes=1))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            sets = [shingles(t.as_py(), words) for t in batch.column(1)]
            ends = np.cumsum([len(s) for s in sets])
            held = np.split(held_twice.value.contains(np.concatenate(sets)), ends[:-1])
            able = [len(s) > 0 and 100 * h.sum() >= percent * len(s) for s, h in zip(sets, held)]
            yield pa.record_batch([
                batch.column(0), pa.array(map(len, sets), pa.int64()),
                pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if a else None for s, a in zip(sets, able)], pa.int64()),
                pa.array([s[h].view(np.int64) if a else None for s, h, a in zip(sets, held, able)], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "class", "tokens"])

    described = materialize(source.mapInArrow(describe, "doc_id bigint, n_shingles bigint, class bigint, tokens array<bigint>"), "shingles")
    held_twice.destroy()
    classes = (described.where("class is not null").groupBy("class")
               .agg(F.first("tokens").alias("tokens"), F.first("n_shingles").alias("n")))
    # each step leaves less of the shingles: what it has read can go
    classes = materialize(classes, "classes")
    members = materialize(described.select("doc_id", "n_shingles", "class"), "members")
    discard(described)
    # copies hold their shingles together: ask again which ones more than one class may hold
    able = _with_shared_shingles(classes, percent, filter_megabytes)
    discard(classes)
    classes = materialize(_with_similar_sizes(able, percent), "comparable-classes")
    discard(able)

    near = materialize(_leader_links(classes, percent), "links")
    groups = connected_components(near)
    grouped = materialize(classes.join(groups, F.col("class") == F.col("node"), "left")
                          .select("class", "n", "tokens", F.coalesce("component", "class").alias("group")), "groups")
    links = near.union(_links_between_groups(grouped, percent))
    found = connected_components(links)

    # the smallest document of a component names it
    labelled = (members.join(found, F.col("class") == F.col("node"), "left")
                .withColumn("label", F.coalesce("component", "class")))
    names = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return (labelled.join(names, "label", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def _with_shared_shingles(classes: DataFrame, percent: int, filter_megabytes: int) -> DataFrame:
    """Classes that may share ``percent`` of their shingles with others, with only those shingles."""
    def values(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)

    held_twice = classes.sparkSession.sparkContext.broadcast(repeat_filter(
        classes.select("tokens"), lambda batch: values(batch.column(0)), 500 * classes.count(), filter_megabytes, probes=1))

    def able(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = held_twice.value.contains(values(batch.column(1)))
            ends = np.cumsum(pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)).astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(held)])[np.concatenate([[0], ends])].astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(sums), batch.column(1).flatten().filter(pa.array(held)))
            sizes = batch.column(2).to_numpy()
            yield pa.record_batch(
                [batch.column(0), tokens, batch.column(2), pa.array(np.int64(1) << _band(sizes) % 64)],
                names=["class", "tokens", "n", "band"]).filter(pa.array(100 * np.diff(sums) >= percent * sizes))

    found = materialize(classes.select("class", "tokens", "n").mapInArrow(
        able, "class bigint, tokens array<bigint>, n bigint, band bigint"), "able-classes")
    held_twice.destroy()
    return found


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(sizes) / BAND).astype(np.int64)


def _with_similar_sizes(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that enough others of one size may match: ``tokens`` are the shared ones, rarest first.

    ``common`` says how common the shingles of a class are on average.
    """
    tokens = classes.select("class", "n", "band", F.explode("tokens").alias("token"))
    holders = (tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held"), F.bit_or("band").alias("bands"))
               .where("held > 1"))
    shared = (tokens.select("class", "n", "token").join(holders, "token").groupBy("class")
              .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("held", "token", "bands"))).alias("t"))
              .where(100 * F.size("t") >= percent * F.col("n"))
              .select("class", "n", F.col("t.token").alias("tokens"), F.col("t.held").alias("held"), F.col("t.bands").alias("bands")))

    def comparable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stay, common = [], []
            for n, held, bands in zip(batch.column(1).to_pylist(), batch.column(3), batch.column(4)):
                common.append(float(np.log(held.values.to_numpy()).sum() / n))
                held_by = np.arange(_band(percent * n / 100), _band(100 * n / percent) + 1)
                least = np.maximum(np.exp(held_by * BAND), percent * n / 100)  # smallest size in the band
                found = (bands.values.to_numpy()[:, None] >> held_by % 64 & 1).sum(axis=0)
                stay.append(bool((found >= percent * (n + least) / (100 + percent) - 1e-6 * n).any()))
            yield pa.record_batch([*batch.columns[:3], pa.array(common, pa.float64())],
                                  names=["class", "n", "tokens", "common"]).filter(pa.array(stay, pa.bool_()))

    return shared.mapInArrow(comparable, "class bigint, n bigint, tokens array<bigint>, common double")


def _similar(a: str, b: str, n_a: str, n_b: str, percent: int):
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.col(n_a) + F.col(n_b) - common)


def _leader_links(classes: DataFrame, percent: int) -> DataFrame:
    """Verified links (a, b) of each class with the leader that each min-hash proposes to it."""
    odd = [int(x) - (1 << 64) if x >= 1 << 63 else int(x) for x in _ODD[8:8 + MIN_HASHES]]

    def lowest(salt: int):
        return F.array_min(F.transform("tokens", lambda token: F.xxhash64(token.bitwiseXOR(F.lit(salt)))))

    keys = F.array(*[F.struct(F.lit(i).alias("i"), lowest(salt).alias("low")) for i, salt in enumerate(odd)])
    buckets = classes.select("class", "common", F.explode(keys).alias("k")).select("class", "common", "k.i", "k.low")
    leaders = (buckets.groupBy("i", "low").agg(F.max(F.struct("common", "class")).alias("most"), F.count(F.lit(1)).alias("size"))
               .where("size > 1").select("i", "low", F.col("most.class").alias("leader")))
    proposed = (buckets.join(leaders, ["i", "low"]).where(F.col("class") != F.col("leader"))
                .select("class", "leader").distinct())
    return _verified(proposed, classes, percent)


def _verified(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    left, right = pairs.columns
    a = classes.select(F.col("class").alias(left), F.col("tokens").alias("tokens_a"), F.col("n").alias("n_a"))
    b = classes.select(F.col("class").alias(right), F.col("tokens").alias("tokens_b"), F.col("n").alias("n_b"))
    sized = pairs.join(a, left).join(b, right).where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    return sized.where(_similar("tokens_a", "tokens_b", "n_a", "n_b", percent)).select(F.col(left).alias("a"), F.col(right).alias("b"))


def _links_between_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """Links between classes of different groups, found through the token-group matrix.

    Similar sets of n and m shingles share percent·(n + m)/(100 + percent). The rarest shingle
    they share therefore has that many left, itself included, in the lists of both.
    """
    def rarest(needed):
        """The rarest shingles, one of which is shared if ``needed`` are, with how many are left from there on."""
        length = F.greatest(F.size("tokens") - F.ceil(needed) + 1, F.lit(0)).cast("int")
        return F.posexplode(F.slice("tokens", F.lit(1), length)).alias("at", "token")

    def enough(n: str, m: str, left: str, left_m: str):
        return percent * (F.col(n) + F.col(m)) <= (100 + percent) * F.least(left, left_m)

    # a set shares percent/100 of itself with a smaller one, and 2·percent/(100 + percent) with a larger one
    held = F.size("tokens").alias("held")
    larger = (grouped.select("class", "group", "n", held, rarest(percent * F.col("n") / 100))
              .select("class", "group", "n", "token", (F.col("held") - F.col("at")).alias("left")))
    smaller = materialize(
        grouped.select("class", "group", "n", held, rarest(2 * percent * F.col("n") / (100 + percent)))
        .select(F.col("class").alias("member"), F.col("group").alias("other"), F.col("n").alias("n_member"), "token",
                (F.col("held") - F.col("at")).alias("left_member")), "rarest-shingles")
    matrix = smaller.groupBy("token", "other").agg(F.min("n_member").alias("smallest"), F.max("left_member").alias("most_left"))
    opened = (larger.join(matrix, "token")
              .where((F.col("group") != F.col("other")) & enough("n", "smallest", "left", "most_left"))
              .select("class", "n", "left", "token", "other"))
    pairs = (opened.join(smaller, ["token", "other"])
             .where((F.col("n_member") <= F.col("n")) & (100 * F.col("n_member") >= percent * F.col("n"))
                    & enough("n", "n_member", "left", "left_member"))
             .select("class", "member").distinct())
    return _verified(pairs, grouped, percent)
