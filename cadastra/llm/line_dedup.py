"""Removal of lines that many documents share.

Two lines are the same when they are equal after stripping blanks at both ends and
lower-casing A-Z. A pair of Bloom filters (see ``repeats``) first tells which lines more than
one document may hold. Only those leave their task: their exact text is counted, and the
lines found in at least ``min_docs`` documents are dropped, either everywhere or everywhere
but at their first occurrence. Every other line is never shuffled on its own.

Edge cases: a NULL or empty text is one empty line, which is never dropped; repeated rows
count as separate documents; an empty table gives an empty result; NULL ids are kept. Columns
other than the text pass through; existing ``n_lines`` and ``n_dropped`` are replaced.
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
from cadastra.session import limit_batches, materialize

BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes) -> list[bytes]:
    """The key of each line; bytes.lower() touches A-Z alone."""
    return [line.strip(BLANKS).lower() for line in text.split(b"\n")]


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_col: str = "doc_id",
                      text_col: str = "text", keep_repeats: bool = False) -> DataFrame:
    """``docs`` with shared lines removed from the text, and ``n_lines`` before, ``n_dropped``.

    ``keep_first`` spares the first occurrence of each shared line by id and line number; with
    ``keep_repeats`` it spares the line's further occurrences in that document too.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    # rows are told apart by id and text, so repeated ids do no harm
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    texts = rows.select("id", "mark", F.col("text").cast("binary").alias("text"))

    def batch_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([xxhash.xxh3_64_intdigest(key) for text in batch.column(0).to_pylist()
                         for key in set(line_keys(text)) if key], np.uint64)

    shared = spark.sparkContext.broadcast(repeat_filter(texts.select("text"), batch_hashes, 16 * docs.count()))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, mark bigint, line int, key binary, first boolean"

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, lines, keys, first = [], [], [], []
            for at, text in enumerate(batch.column(2).to_pylist()):
                own = line_keys(text)
                hit = shared.value.contains(np.array([xxhash.xxh3_64_intdigest(key) for key in own], np.uint64))
                seen = set()
                for line in np.flatnonzero(hit).tolist():
                    if key := own[line]:
                        owner.append(at), lines.append(line), keys.append(key), first.append(key not in seen)
                        seen.add(key)
            took = pa.array(owner, pa.int64())
            yield pa.record_batch([batch.column(0).take(took), batch.column(1).take(took), pa.array(lines, pa.int32()),
                                   pa.array(keys, pa.binary()), pa.array(first, pa.bool_())],
                                  names=["id", "mark", "line", "key", "first"])

    found = materialize(texts.mapInArrow(suspects, schema), "suspected-lines")
    shared.destroy()
    confirmed = (found.groupBy("key").agg(F.sum(F.col("first").cast("long")).alias("n_docs"),
                                          F.min(F.struct("id", "mark", "line")).alias("origin"))
                 .where(F.col("n_docs") >= min_docs))
    # written first: adaptive execution can then split a very common line's partition in the join
    doomed = found.join(materialize(confirmed, "shared-lines"), "key")
    if keep_first:
        spared = ["id", "mark"] if keep_repeats else ["id", "mark", "line"]
        doomed = doomed.where(~F.struct(*spared).eqNullSafe(F.struct(*[F.col(f"origin.{c}") for c in spared])))
    drops = doomed.groupBy(F.col("id").alias("drop_id"), F.col("mark").alias("drop_mark")).agg(
        F.collect_set("line").alias("lines"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(text: pd.Series, doomed_lines: pd.Series) -> pd.DataFrame:
        out = []
        for body, gone in zip(text, doomed_lines):
            lines = body.split("\n")
            gone = set() if gone is None else set(gone.tolist())
            out.append(("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else body, len(lines), len(gone)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    kept = (rows.join(drops, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("mark") == F.col("drop_mark")), "left")
            .select("row", without("text", "lines").alias("kept")))
    others = [F.col("kept.text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns
              if c not in ("n_lines", "n_dropped")]
    return kept.select(*others, "kept.n_lines", "kept.n_dropped")
