"""SimHash fingerprints of documents and the search for near ones.

A text's terms are its pairs of neighbouring words. Each distinct term votes on every bit of
the fingerprint with its hash, weighted by 1 + ln(times it occurs); a bit is set where the
weighted votes are positive. The share of differing bits estimates the angle between two
texts' term vectors, so ``likeness`` is the cosine of that angle.

Fingerprints within ``radius`` bits of each other agree on at least one of ``radius + 1``
blocks of bits. ``near_fingerprints`` keeps one table per block, permuted so that the block
leads, and compares only fingerprints that share a block. It works on distinct fingerprints,
so thousands of copies of one text are one entry.

Edge cases: a NULL or blank text has no terms and the fingerprint of all zeros; repeated rows
get equal fingerprints; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 128
# Words, taken apart after 12 bytes so that text without blanks has terms too.
_PARTS = re.compile(rb"[^\x20\x09-\x0D]{1,12}")


def fingerprint(text: str) -> bytes:
    """The fingerprint of one text, ``BITS // 8`` bytes."""
    parts = _PARTS.findall(text.encode("utf-8", "surrogatepass"))
    if not parts:
        return bytes(BITS // 8)
    terms = [a + b" " + b for a, b in zip([b"", *parts], parts)]
    hashes = b"".join(map(xxhash.xxh3_128_digest, terms))
    distinct, times = np.unique(np.frombuffer(hashes, "V16"), return_counts=True)
    bits = np.unpackbits(distinct.view(np.uint8).reshape(-1, BITS // 8), axis=1)
    weights = 1 + np.log(times)
    votes = bits.sum(axis=0, dtype=np.int64) if len(distinct) == len(terms) else weights @ bits
    return np.packbits(2 * votes > weights.sum()).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of two texts' term vectors, 0 to 1; equal fingerprints give 1."""
    differing = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, math.cos(math.pi * differing / BITS))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(text.as_py() or "").hex() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(made, pa.string())], names=["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, fingerprint string")


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` holds hexadecimal fingerprints of ``BITS`` bits in ``fingerprint``. Documents
    of a fingerprint are found by joining back on it.
    """
    digits = BITS // 4
    edges = [digits * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[F.struct(F.lit(i).alias("table"), F.substring("fingerprint", a + 1, b - a).alias("block"))
                       for i, (a, b) in enumerate(zip(edges, edges[1:]))])
    tables = (prints.select("fingerprint").where(F.col("fingerprint").isNotNull()).distinct()
              .select("fingerprint", F.explode(blocks).alias("t")).select("fingerprint", "t.table", "t.block"))
    a, b = tables.withColumnRenamed("fingerprint", "a"), tables.withColumnRenamed("fingerprint", "b")

    def word(column: str, at: int) -> Column:
        # two halves of eight digits: conv() gives unsigned text that a signed long can't always hold
        return F.conv(F.substring(column, at + 1, 8), 16, 10).cast("long")

    distance = sum((F.bit_count(word("a", at).bitwiseXOR(word("b", at))) for at in range(0, digits, 8)), F.lit(0))
    return (a.join(b, ["table", "block"]).where(F.col("a") < F.col("b"))
            .withColumn("distance", distance.cast("int")).where(F.col("distance") <= radius)
            .select("a", "b", "distance").distinct())


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Fingerprints of each document, of ``edit(text, next text)``, and of the next document.

    Next means the next lower id; after the lowest comes the highest. Documents are
    range-partitioned and sorted by falling id, so each task streams through its range with
    two texts in memory. Only the outermost documents of each range, two per partition, meet
    their neighbours in a second step.

    Equal ids are ordered by a hash of their text. A single document is its own next.
    """
    spark = docs.sparkSession
    tie = F.xxhash64("text")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (source.withColumn("tie", tie).repartitionByRange(parts, F.desc("doc_id"), F.desc("tie"))
              .sortWithinPartitions(F.desc("doc_id"), F.desc("tie")))
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64()),
                        ("tie", pa.int64()), ("first_text", pa.string()), ("last_text", pa.string())])

    def compared(doc_id, text, own, next_text, next_own) -> tuple:
        edited = edit(text, next_text)
        changed = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own.hex(),
                changed.hex(), likeness(own, changed), likeness(own, next_own))

    def record(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for doc_id, text, mark in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                own = fingerprint(text)
                if held is None:
                    out.append((doc_id, None, None, None, None, None, None, mark, text, None))
                else:
                    out.append(compared(*held[:3], text, own) + (None, None, None))
                held = (doc_id, text, own, mark)
            if out:
                yield record(out)
        if held is not None:
            yield record([(held[0], None, None, None, None, None, None, held[3], None, held[1])])

    from cadastra.session import materialize  # the ranges must be drawn once for both steps
    made = materialize(ranged.select("doc_id", "text", "tie").mapInArrow(run, _ddl(schema)), "simhash")
    inner = made.where("n_chars is not null")
    edges = made.where("n_chars is null")
    # first and last document of every range, in order: a last one is followed by the next range's first
    order = [F.desc("doc_id"), F.desc("tie"), F.col("last_text").isNotNull()]
    following = F.lead("first_text").over(Window.orderBy(*order))
    top = F.first("first_text").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    pairs = edges.select("doc_id", "last_text", F.coalesce(following, top).alias("next_text")).where("last_text is not null")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compared(doc_id, text, fingerprint(text), after, fingerprint(after)) + (None, None, None)
                    for doc_id, text, after in zip(*[c.to_pylist() for c in batch.columns])]
            if rows:
                yield record(rows)

    return inner.unionByName(pairs.mapInArrow(finish, _ddl(schema))).drop("tie", "first_text", "last_text")


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.float64(): "double"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def replace_tail(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many first characters of ``other``, or all it has."""
    n = len(text) // 3
    return text[:len(text) - n] + other[:n]
