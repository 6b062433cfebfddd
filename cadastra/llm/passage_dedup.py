"""Removal of passages that an earlier document already holds, by exact byte matching.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a document with a
smaller id. Matching is exact and works on whole texts, in steps that each narrow the work:

1. Texts are cut into chunks at places that their content chooses. A chunk reaches over the
   start of the next, so each window lies whole in one chunk. A chunk that an earlier
   document holds too goes at once, and only its first copy is searched further.
2. Every window of ``LENGTH`` bytes is represented by the smallest hash among its short
   substrings, its anchor. Equal windows have equal anchors, so a window whose anchor only
   one document holds (see ``repeats``) has no match. Most text ends here.
3. Neighbouring windows with one anchor form a strip. Equal strips are counted once, with
   the smallest id that holds them, so any number of copies is one strip.
4. Strips with one anchor go to one task. It builds a run-length index over them: the
   Burrows-Wheeler transform of the strips, stored as runs. Within a run the step to the
   preceding byte is one addition, so only run starts are kept, and repetitive strips have
   few runs. All strips stream backwards through the index together. Suffixes that share
   ``LENGTH`` bytes lie next to each other, and the smallest id of each such stretch is
   the owner of that window.
5. A document drops the windows whose owner has a smaller id.

An anchor with more than ``CROWD`` different strips, such as a common phrase in varied
surroundings, is split: its windows become strips of their own, dealt by their content.

Edge cases: a NULL text is empty; texts shorter than ``LENGTH`` never match; repeated ids
don't match each other; a NULL id counts as larger than all others; an empty table gives an
empty result. Columns other than the text pass through; existing ``n_bytes``, ``n_removed``
and ``spans`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.repeats import repeat_filter
from cadastra.session import discard, materialize

LENGTH = 50
ANCHOR = 32
CROWD = 4096
CHUNK = 12  # strips in a chunk, on average
_WINDOWS = 19  # most windows in a strip
_LAST = (1 << 63) - 1
_BASE = 0x9E3779B97F4A7C15


def _anchors(text: bytes) -> np.ndarray:
    """The anchor of each window: the smallest hash of the ``ANCHOR``-byte strings in it."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64)
    hashes, size, base = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, _BASE
    while size < ANCHOR:  # each pass joins two neighbouring strings to one of twice the length
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        size, base = 2 * size, base * base % (1 << 64)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    span, wide = LENGTH - ANCHOR + 1, 1
    while 2 * wide <= span:
        hashes = np.minimum(hashes[:-wide], hashes[wide:])
        wide *= 2
    return np.minimum(hashes[:len(hashes) - (span - wide)], hashes[span - wide:])


def _strips(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each strip."""
    anchors = _anchors(text)
    if not len(anchors):
        return anchors, np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1])
    count = np.diff(np.append(first, len(anchors)))
    if count.max() > _WINDOWS:  # periodic text keeps one anchor for long
        parts = -(-count // _WINDOWS)
        inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, left = np.repeat(first, parts) + inner * _WINDOWS, np.repeat(count, parts) - inner * _WINDOWS
        count = np.minimum(left, _WINDOWS)
    return anchors[first], first, count


def _chunks(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """First windows of the chunks, closed by the number of windows, and a 128-bit hash of each chunk."""
    anchors = _anchors(text)
    if not len(anchors):
        return np.zeros(1, np.int64), []
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    bounds = np.concatenate([[0], changes[anchors[changes] % np.uint64(CHUNK) == 0], [len(anchors)]])
    return bounds, [xxhash.xxh3_128_digest(text[a:b + LENGTH - 1]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values in ascending order, equal ones as they come, and the rank of each value among the distinct ones."""
    bits = len(values).bit_length()
    if int(values.max()) >> 63 - bits:
        order = np.argsort(values, kind="stable")
        values = values[order]
    else:  # value and place in one number: sorting numbers is several times faster than sorting places
        both = np.sort(values << bits | np.arange(len(values)))
        order, values = both & (1 << bits) - 1, both >> bits
    rank = np.empty(len(values), np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
    return order, rank


def window_owners(strips: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each strip, the smallest id of any strip holding each of its windows."""
    sizes = np.array([len(s) for s in strips])
    text = np.zeros(sizes.sum() + len(strips), np.int64)  # bytes as 1 to 256, every strip closed by 0
    ends = np.cumsum(sizes + 1) - 1
    text[np.delete(np.arange(len(text)), ends)] = np.frombuffer(b"".join(strips), np.uint8).astype(np.int64) + 1

    # suffixes are ranked by twice as many bytes each time; equal ones keep the order of their strips
    def shifted(values: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([values[by:], np.zeros(min(by, len(values)), np.int64)])[:len(values)]

    left = np.repeat(ends, sizes + 1) - np.arange(len(text))  # bytes up to the strip's end
    rank = np.zeros(len(text), np.int64)
    for i in range(5):
        rank = rank * 257 + np.where(left >= i, shifted(text, i), 0)
    known, half = 5, None
    while True:
        order, rank = _ranked(rank)
        if 2 * known >= LENGTH and half is None:
            half, reach = rank, known
        if known > sizes.max():
            break
        rank = rank * (rank[order[-1]] + 2) + np.where(left >= known, shifted(rank, known) + 1, 0)
        known *= 2

    # stretches of suffixes sharing LENGTH bytes, and the smallest id in each
    rest = np.where(left >= LENGTH - reach, shifted(half, LENGTH - reach), -1)
    new = (half[order][1:] != half[order][:-1]) | (rest[order][1:] != rest[order][:-1])
    stretch = np.concatenate([[0], np.flatnonzero(new) + 1])
    owner = np.minimum.reduceat(np.repeat(ids, sizes + 1)[order], stretch)
    stretch_of = np.repeat(np.arange(len(stretch), dtype=np.int32), np.diff(np.append(stretch, len(order))))

    # the transform as runs: where each starts, and where its first entry's preceding byte ranks
    before = text[order - 1]
    run = np.concatenate([[0], np.flatnonzero(before[1:] != before[:-1]) + 1])
    length, by_byte = np.diff(np.append(run, len(before))), np.argsort(before[run], kind="stable")
    step = np.empty(len(run), np.int64)
    step[by_byte] = np.cumsum(length[by_byte]) - length[by_byte]
    step -= run
    run_of = np.repeat(np.arange(len(run), dtype=np.int32), length)
    del order, rank, half, rest, before

    # closing marks rank first, in the order of their strips: start there and walk back
    flat = np.empty(int((sizes - LENGTH + 1).sum()), np.int64)
    base = np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1)
    walking, at = np.arange(len(strips)), np.arange(len(strips))
    for done in range(1, int(sizes.max()) + 1):
        going = sizes[walking] >= done
        walking, at = walking[going], at[going]
        at = at + step[run_of[at]]
        if done >= LENGTH:
            flat[base[walking] + sizes[walking] - done] = owner[stretch_of[at]]
    return np.split(flat, base[1:])


def drop_repeated_passages(docs: DataFrame, filter_megabytes: int = 64, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with the bytes kept of each text (binary), ``n_bytes``, ``n_removed`` and the removed ``spans``."""
    spark = docs.sparkSession
    def text_of(column):
        return F.coalesce(column, F.lit("")).cast("binary")

    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
                       F.xxhash64(text_of(F.col(text_col))).alias("mark"))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), text_of(F.col(text_col)).alias("text"))
    texts = texts.withColumn("mark", F.xxhash64("text")).select("id", "mark", "text")
    copied = materialize(_copied_chunks(texts), "copied-chunks")
    rest = materialize(_without_copies(texts, copied), "first-copies")

    def batch_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, np.uint64), *[np.unique(_strips(t.as_py())[0]) for t in batch.column(0)]])

    shared = spark.sparkContext.broadcast(
        repeat_filter(rest.select("text"), batch_hashes, 200 * docs.count(), filter_megabytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, offsets = (batch.column(i).to_numpy() for i in (0, 1, 3))
            for at in range(0, len(ids), 256):
                owner, starts, keys, strips = [], [], [], []
                for i, text in enumerate(batch.column(2)[at:at + 256].to_pylist(), at):
                    anchors, first, count = _strips(text)
                    hit = np.flatnonzero(shared.value.contains(anchors))
                    owner.append(np.full(len(hit), i))
                    starts.append(offsets[i] + first[hit]), keys.append(anchors[hit])
                    strips += [text[a:a + n + LENGTH - 1] for a, n in zip(first[hit].tolist(), count[hit].tolist())]
                owner = np.concatenate(owner)
                yield pa.record_batch([pa.array(ids[owner]), pa.array(marks[owner]), pa.array(np.concatenate(starts).astype(np.int32)),
                                       pa.array(np.concatenate(keys).view(np.int64)), pa.array(strips, pa.binary())],
                                      names=["id", "mark", "start", "anchor", "strip"])

    strips = materialize(rest.mapInArrow(
        cut, "id bigint, mark bigint, start int, anchor bigint, strip binary"), "strips")
    shared.destroy()
    discard(rest)
    distinct = strips.groupBy("anchor", "strip").agg(F.min("id").alias("id"), F.max("id").alias("last"))
    distinct = materialize(distinct, "distinct-strips")
    crowded = materialize(distinct.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor"), "crowded-anchors")

    def windows(table: DataFrame) -> DataFrame:
        """Strips of crowded anchors as single windows, each under its own hash; ``at`` is its place in the strip."""
        return (table.join(crowded, "anchor", "left_semi")
                .withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("strip") - LENGTH)))
                .withColumn("strip", F.expr(f"substring(strip, at + 1, {LENGTH})")).withColumn("anchor", F.xxhash64("strip")))

    indexed = distinct.join(crowded, "anchor", "left_anti").select("anchor", "strip", "id", "last").union(
        windows(distinct).groupBy("anchor", "strip").agg(F.min("id").alias("id"), F.max("last").alias("last")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index whole anchors, about 256 KB of strips at a time: an index takes a hundred times its text."""
        held: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = window_owners([h[1] for h in held], np.array([h[2] for h in held], np.int64))
            # where no document is later than the owners, nothing goes
            late = [i for i, owners in enumerate(found) if owners.min() < held[i][3]]
            runs = []
            for owners in (found[i] for i in late):
                first = np.concatenate([[0], np.flatnonzero(owners[1:] != owners[:-1]) + 1])
                runs.append([{"at": int(a), "n": int(n), "owner": int(o)}
                             for a, n, o in zip(first, np.diff(np.append(first, len(owners))), owners[first])])
            return pa.record_batch([pa.array([held[i][0] for i in late], pa.int64()), pa.array([held[i][1] for i in late], pa.binary()),
                                    pa.array(runs, pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("owner", pa.int64())])))],
                                   names=["anchor", "strip", "owners"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if size > 1 << 18 and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[1])
        if held:
            yield flush()

    owners = (indexed.repartition(parts, "anchor").sortWithinPartitions("anchor")
              .mapInArrow(own, "anchor bigint, strip binary, owners array<struct<at:int, n:int, owner:bigint>>")
              .select("anchor", F.xxhash64("strip").alias("strip_hash"), "owners"))
    key = ("id", "mark", "start", "anchor", F.xxhash64("strip").alias("strip_hash"))
    places = strips.join(crowded, "anchor", "left_anti").select(*key).union(
        windows(strips).withColumn("start", F.col("start") + F.col("at")).select(*key))
    earlier = places.join(owners, ["anchor", "strip_hash"]).select(
        F.col("id").alias("drop_id"), F.col("mark").alias("drop_mark"), F.filter(
            F.transform("owners", lambda o: F.when(o["owner"] < F.col("id"), F.struct(
                (F.col("start") + o["at"]).alias("a"), (F.col("start") + o["at"] + o["n"] + LENGTH - 1).alias("b")))),
            lambda o: o.isNotNull()).alias("gone")).where(F.size("gone") > 0)
    whole = copied.select(F.col("id").alias("drop_id"), F.col("mark").alias("drop_mark"), F.transform(
        "chunks", lambda c: F.struct(c["a"].alias("a"), (c["b"] + LENGTH - 1).alias("b"))).alias("gone"))
    gone = earlier.union(whole).groupBy("drop_id", "drop_mark").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    # written before the texts are shuffled: only what goes is still needed then
    gone = materialize(gone, "removed-windows")
    for table in (strips, distinct, crowded, copied):
        discard(table)

    @F.pandas_udf("text binary, n_bytes long, n_removed long, spans array<struct<start:int, end:int>>")
    def without(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, removed):
            merged: list[list[int]] = []
            for a, b in sorted((s["a"], s["b"]) for s in spans) if spans is not None else []:
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            cuts = [0, *[x for span in merged for x in span], len(text)]
            kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            out.append((kept, len(text), len(text) - len(kept), [{"start": a, "end": b} for a, b in merged]))
        return pd.DataFrame(out, columns=["text", "n_bytes", "n_removed", "spans"])

    kept = (rows.join(gone, (F.col("id") == F.col("drop_id")) & (F.col("mark") == F.col("drop_mark")), "left")
            .select("row", without(text_of(F.col(f"row.`{text_col}`")), "gone").alias("kept")))
    added = ("n_bytes", "n_removed", "spans")
    return kept.select(*[F.col("kept.text").alias(c) if c == text_col else F.col(f"row.`{c}`")
                         for c in docs.columns if c not in added], *[f"kept.{c}" for c in added])


def _copied_chunks(texts: DataFrame) -> DataFrame:
    """``id, mark, chunks(a, b)``: the windows of each text that lie in chunks of an earlier document."""
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            found = [_chunks(t.as_py()) for t in batch.column(2)]
            of = np.repeat(np.arange(len(found)), [len(hashes) for _, hashes in found])
            yield pa.record_batch([
                pa.array(batch.column(0).to_numpy()[of]), pa.array(batch.column(1).to_numpy()[of]),
                pa.array(np.concatenate([b[:-1] for b, _ in found]).astype(np.int32)),
                pa.array(np.concatenate([b[1:] for b, _ in found]).astype(np.int32)),
                pa.array([h for _, hashes in found for h in hashes], pa.binary())], names=["id", "mark", "a", "b", "chunk"])

    chunks = texts.mapInArrow(chunk, "id bigint, mark bigint, a int, b int, chunk binary")
    first = (chunks.groupBy("chunk").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
             .select("chunk", "first"))
    return (chunks.join(first, "chunk").where("first < id").groupBy("id", "mark")
            .agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("chunks")))


def _without_copies(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """``id, mark, text, start``: the stretches of each text between its copied chunks."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 500) for whole in batches for at in range(0, whole.num_rows, 500)):
            of, parts, starts = [], [], []
            for i, (text, chunks) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                text = text.as_py()
                ends = [0, *[x for c in chunks or [] for x in (c["a"], c["b"])], len(text) - LENGTH + 1]
                for a, b in zip(ends[::2], ends[1::2]):
                    if a < b:
                        of.append(i), starts.append(a), parts.append(text[a:b + LENGTH - 1])
            rows = np.array(of, np.int64)
            yield pa.record_batch([pa.array(batch.column(0).to_numpy()[rows]), pa.array(batch.column(1).to_numpy()[rows]),
                                   pa.array(parts, pa.binary()), pa.array(starts, pa.int32())],
                                  names=["id", "mark", "text", "start"])

    return (texts.join(copied, ["id", "mark"], "left").select("id", "mark", "text", "chunks")
            .mapInArrow(stretches, "id bigint, mark bigint, text binary, start int"))
