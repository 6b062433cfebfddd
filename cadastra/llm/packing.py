"""Packing of tokenised documents into training sequences of bounded length.

A document becomes its token ids and one closing id. It is cut every ``capacity`` ids, so
only its last piece is shorter than a sequence. Pieces are then dealt into groups of a few
thousand, at random or by neighbourhood, and each group is packed on its own by first-fit decreasing: pieces go,
longest first, into the first sequence with room. A tournament tree over the free room of
the open sequences finds that sequence in logarithmic time. Groups are independent, so a
lost executor costs the groups it held, and each is large enough that its fit is as tight as
one global run's: what stays empty is mostly the last sequence of a group.

Edge cases: a NULL text counts as empty and yields its closing id alone; repeated rows are
packed once each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.llm.byte_bpe import byte_bpe
from cadastra.session import limit_batches

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, closing_id: int = 1,
               id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: where it starts in its document, its length, checksum and ids.

    Special tokens written out in a text get their own ids, as the vocabulary's file asks for.

    ``with_ids=False`` leaves ``ids`` NULL where only the layout is wanted, which keeps the
    shuffle to a few bytes per piece.
    """
    limit_batches(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or "", special=True), closing_id], "<u4").tobytes()
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total, piece if with_ids else None))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(cut, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    ``room`` is a tournament tree: leaf i holds the free room of sequence i, every other node
    the larger of its two children. The first sequence with room for a piece is found by
    going left whenever the left half has one.
    """
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


GROUP_PIECES = 4096


def random_groups(pieces: DataFrame, seed: int = 7) -> Column:
    """Groups of about ``GROUP_PIECES`` pieces, drawn by a seeded hash of document and start.

    ``pieces`` is counted, so it should be a written table. A document with very many pieces
    spreads over all groups.
    """
    n_groups = max(1, round(pieces.count() / GROUP_PIECES))
    return F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.lit(n_groups))


def neighbour_groups() -> Column:
    """Groups of ``GROUP_PIECES`` pieces that follow each other, for documents whose order matters."""
    return F.shiftright(F.monotonically_increasing_id(), GROUP_PIECES.bit_length() - 1)


def pack(pieces: DataFrame, groups: Column, capacity: int = 2048) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and the ``offset`` of the piece within it.

    ``groups`` tells which pieces are packed together.
    """
    dealt = pieces.withColumn("group_id", groups.cast("long"))
    schema = f"{pieces.drop('group_id').schema.simpleString()[7:-1].replace(':', ' ')}, sequence_id bigint, offset bigint"

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable", ignore_index=True)
        sequence, offset = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        group = int(rows["group_id"].iloc[0])
        return rows.drop(columns="group_id").assign(sequence_id=(group << 20) + sequence, offset=offset)

    return dealt.groupBy("group_id").applyInPandas(place, schema)


def sequences(packed: DataFrame, capacity: int = 2048, padding_id: int = 0) -> DataFrame:
    """Training rows: ``sequence_id``, ``ids`` (little-endian 32-bit, padded to ``capacity``), ``n_tokens``.

    Needs pieces cut with their ids.
    """
    filler = np.full(capacity, padding_id, "<u4").tobytes()
    ids = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"]))
    return (packed.groupBy("sequence_id")
            .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n_tokens"))
            .select("sequence_id", "n_tokens", F.concat(ids, F.substring(
                F.lit(filler), F.lit(1), (4 * (capacity - F.col("n_tokens"))).cast("int"))).alias("ids")))
