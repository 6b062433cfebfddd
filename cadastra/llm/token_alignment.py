"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into intervals. All intervals of both are sorted by start;
with the running maximum of their ends, a new group begins wherever a start reaches it, which
is where both tokenizers cut at the same byte. Within a group every overlapping pair of tokens
is spelled out, and a pair is linked when both tokens end at the same byte.

``align_documents`` also tells how often each linked pair of ids occurs in the whole corpus.
Documents are aligned in blocks of a few megabytes. A block sends its distinct pairs to be
counted and gets back the counts of just these pairs, so no task holds the counts of the whole
corpus and a very common pair is one row per block.

Edge cases: texts that are NULL or empty, and texts that one of the tokenizers does not give
back byte for byte, have no tokens: all their numbers are 0 and ``groups`` is ''. Repeated rows
count as separate documents; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.byte_bpe import byte_bpe
from cadastra.session import limit_batches, materialize

BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("n_overlaps", pa.int64()), ("groups_sha256", pa.string()), ("links", pa.binary()),
    ("slot", pa.int32()), ("pair", pa.int64()), ("times", pa.int64())])
BLOCK_DDL = ("block bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_overlaps bigint, "
             "groups_sha256 string, links binary, slot int, pair bigint, times bigint")
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
           "groups_sha256 string, n_overlaps bigint")


class PieceVocabulary:
    """A sentencepiece model and the bytes of each of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _pieces(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


def coalesce(length_a: np.ndarray, length_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two ways to cut the same bytes, given the lengths of their tokens.

    Returns the group of each A token and of each B token, and the overlapping pairs as
    positions of their A and B tokens.
    """
    n_a = len(length_a)
    end = np.concatenate([np.cumsum(length_a), np.cumsum(length_b)])
    start = end - np.concatenate([length_a, length_b])
    is_b = np.arange(len(end)) >= n_a
    order = np.lexsort((is_b, start))
    start, reach = start[order], np.maximum.accumulate(end[order])
    opens = np.ones(len(order), bool)
    opens[1:] = start[1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    # at each start, the latest A and the latest B token overlap
    last_a = np.maximum.accumulate(np.where(is_b[order], 0, order))
    last_b = np.maximum.accumulate(np.where(is_b[order], order - n_a, 0))
    settled = np.ones(len(order), bool)
    settled[:-1] = start[1:] != start[:-1]
    return group[:n_a], group[n_a:], last_a[settled], last_b[settled]


def _spell(ids: list[list[int]], groups: list[np.ndarray], owner: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2`` for each document: the ids of A and B in every group.

    ``owner`` is the document of each group.
    """
    every, group = np.concatenate(ids), np.concatenate(groups)
    kind = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    order = np.lexsort((kind, group))
    every, group, kind = every[order], group[order], kind[order]
    last = np.ones(len(every), bool)  # last id of its side in the group
    last[:-1] = (kind[1:] != kind[:-1]) | (group[1:] != group[:-1])
    after = np.where(last, 1 + kind, 0)
    distinct, code = np.unique(3 * every + after, return_inverse=True)
    words = [f"{c // 3}{',|;'[c % 3]}" for c in distinct.tolist()]
    tokens = [words[c] for c in code.tolist()]
    cuts = np.searchsorted(owner[group], np.arange(owner[-1] + 2)).tolist()
    return ["".join(tokens[a:b])[:-1] for a, b in zip(cuts, cuts[1:])]


def align_block(doc_ids: list, texts: list[str | None], block: int, path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """A row per document, then a row per distinct pair of linked ids of the block."""
    a, b = byte_bpe(path_a), _pieces(path_b)
    pieces = b.encode([text or "" for text in texts])
    rows, ids_a, ids_b, aligned = [], [], [], []
    for i, (doc_id, text) in enumerate(zip(doc_ids, texts)):
        rows.append([block, doc_id, 0, 0, 0, 0, 0, "", b""])
        if not text:
            continue
        whole = " " + text
        own = a.encode(whole)
        expected = whole.encode("utf-8", "surrogatepass")
        if b"".join([a.token_bytes[t] for t in own]) == expected == b"".join([b.token_bytes[t] for t in pieces[i]]):
            aligned.append(i)
            ids_a.append(own)
            ids_b.append(pieces[i])
    pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if aligned:
        n_a, n_b = [np.array([len(ids) for ids in side]) for side in (ids_a, ids_b)]
        flat_a, flat_b = [np.fromiter((t for ids in side for t in ids), np.int64) for side in (ids_a, ids_b)]
        length_a, length_b = [np.array([len(t) for t in v.token_bytes])[ids] for v, ids in ((a, flat_a), (b, flat_b))]
        group_a, group_b, over_a, over_b = coalesce(length_a, length_b)
        together = np.cumsum(length_a)[over_a] == np.cumsum(length_b)[over_b]
        link_a, link_b = over_a[together], over_b[together]
        doc_of_a = np.repeat(np.arange(len(aligned)), n_a)
        owner = np.empty(group_a[-1] + 1, np.int64)
        owner[group_a] = doc_of_a
        pairs, slots, times = np.unique(flat_a[link_a] << 32 | flat_b[link_b], return_inverse=True, return_counts=True)
        n_groups, n_links, n_overlaps = [np.bincount(x, minlength=len(aligned)) for x in (owner, doc_of_a[link_a], doc_of_a[over_a])]
        cuts = np.cumsum(n_links)
        spelled = _spell([flat_a, flat_b], [group_a, group_b], owner)
        for k, i in enumerate(aligned):
            digest = hashlib.sha256(spelled[k].encode()).hexdigest()
            links = slots[cuts[k] - n_links[k]:cuts[k]].astype("<u4").tobytes()
            rows[i][2:] = [int(x[k]) for x in (n_a, n_b, n_groups, n_links, n_overlaps)] + [digest, links]
    nothing = [pa.nulls(len(rows), t) for t in BLOCK.types[9:]]
    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), BLOCK.types)] + nothing, schema=BLOCK)
    if len(pairs):
        nothing = [pa.nulls(len(pairs), t) for t in BLOCK.types[1:9]]
        yield pa.record_batch([pa.array(np.full(len(pairs), block)), *nothing, pa.array(np.arange(len(pairs), dtype=np.int32)),
                               pa.array(pairs), pa.array(times.astype(np.int64))], schema=BLOCK)


def align_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How a byte-level vocabulary (A) and a sentencepiece model (B) cut each document.

    Both see the text behind one space, which B adds by itself. Per document: tokens of each,
    groups, links, overlapping pairs, how many links are their B id's most frequent one in the
    corpus (ties included), the corpus counts of its links summed, and the digest of its groups.
    """
    limit_batches(docs.sparkSession, megabytes=2)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            if batch.num_rows:
                yield from align_block(*[c.to_pylist() for c in batch.columns], first + number, path_a, path_b)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    blocks = materialize(source.mapInArrow(align, BLOCK_DDL), "token-alignment")
    found = blocks.where("pair is not null").select("block", "slot", "pair", "times")
    counts = found.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    known = found.join(counts, "pair").select(F.col("block").alias("of_block"), "slot", "count", "best")

    def add_up(documents: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("slot")
        links = np.frombuffer(b"".join(documents["links"]), "<u4")
        ends = np.cumsum(documents["n_links"].to_numpy(np.int64))
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            so_far = np.concatenate([[0], np.cumsum(known[column].to_numpy(np.int64)[links])])
            documents[name] = so_far[ends] - so_far[ends - documents["n_links"]]
        return documents[[field.split()[0] for field in ALIGNED.split(", ")]]

    documents = blocks.where("pair is null").drop("slot", "pair", "times")
    return documents.groupBy("block").cogroup(known.groupBy("of_block")).applyInPandas(add_up, ALIGNED)
