"""Language-model scores of documents from a probabilistic suffix tree.

A text is read as its lower-cased words, each followed by one blank, and an end symbol;
symbols are bytes. The tree's states are contexts of up to ``DEPTH`` symbols:

* a context is a candidate when it makes up at least ``least_share`` of all training
  positions, which bounds the tree by ``DEPTH / least_share`` states whatever the corpus;
* it is retained when its next-symbol distribution diverges enough from that of its suffix
  (or a longer retained context needs it as one);
* its distribution is smoothed with that of its suffix, so every symbol has a chance.

Each symbol is scored in the longest retained state that its history ends in. Counts come
from every training document: tasks count their own contexts and the counts are summed in
one shuffle. The same pass counts words for the unigram score given for comparison. Counts of
frequent words (at most ``1 / least_share``) go to every executor; rare ones are joined.

Edge cases: a NULL or blank text is the end symbol alone; without training rows every symbol
is equally likely; repeated rows are scored each; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.session import limit_batches, materialize

DEPTH = 5
SYMBOLS = 256
_END = b"\n"  # never part of a word
_STEP = 1 << 20
_SMOOTHING = 8.0
_TOKEN, _CONTEXT = 0, 1


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _hashes(words: list[bytes]) -> np.ndarray:
    """Signed hashes of the words and, last, of the end symbol."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in [*words, _END]), np.uint64, len(words) + 1).view(np.int64)


def _batches_of(texts: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about a step's worth of text."""
    start, size = 0, 0
    for i, words in enumerate(texts):
        size += sum(map(len, words)) + len(words)
        if size >= _STEP or i + 1 == len(texts):
            yield start, i + 1
            start, size = i + 1, 0


def _grams(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every symbol: its document's number, and the symbol with the ``DEPTH`` before it as one integer."""
    pad = _END * DEPTH
    parts = [pad + b" ".join([*words, _END]) for words in texts]
    data, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
    for at in range(0, len(data), _STEP):
        piece = data[max(0, at - DEPTH):at + _STEP].astype(np.uint64)
        piece = piece if at else np.concatenate([np.zeros(DEPTH, np.uint64), piece])
        gram = np.zeros(len(piece) - DEPTH, np.uint64)
        for i in range(DEPTH + 1):
            gram = gram << np.uint64(8) | piece[i:len(piece) - DEPTH + i]
        places = np.arange(at, at + len(gram))
        owner = np.searchsorted(ends, places, side="right")
        real = places - (ends - [len(p) for p in parts])[owner] >= DEPTH  # not the padding
        yield owner[real], gram[real]


@dataclass
class SuffixTree:
    """Per depth: retained contexts with their fall-back weight, and their (context, symbol) log10 chances."""

    contexts: list[np.ndarray]
    fall_back: list[np.ndarray]
    pairs: list[np.ndarray]
    chances: list[np.ndarray]
    unseen: float

    def score(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last symbol after the symbols before it."""
        result, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for depth in range(len(self.contexts) - 1, -1, -1):
            pair = grams[open_] & np.uint64((1 << 8 * (depth + 1)) - 1)
            state, there = _find(self.contexts[depth], pair >> np.uint64(8))
            place, seen = _find(self.pairs[depth], pair)
            seen &= there
            result[open_[seen]] += self.chances[depth][place[seen]]
            missed = there & ~seen
            result[open_[missed]] += self.fall_back[depth][state[missed]]
            open_ = open_[~seen]
        result[open_] += self.unseen
        return result


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def grow_tree(counts: list[tuple[np.ndarray, np.ndarray]], penalty: float = 0.5) -> SuffixTree:
    """Retain contexts by divergence and smooth their distributions.

    ``counts[d]`` holds sorted (context of d symbols, symbol) pairs and their counts, for every
    candidate context. A context must gain ``penalty`` nats per distinct next symbol over its suffix.
    """
    chances, contexts, weights, gains = [], [], [], []
    for depth, (pairs, n) in enumerate(counts):
        context, first, of = np.unique(pairs >> np.uint64(8), return_index=True, return_inverse=True)
        total = np.add.reduceat(n, first) if len(n) else n.astype(float)
        if depth:
            shorter, _ = _find(counts[depth - 1][0], pairs & np.uint64((1 << 8 * depth) - 1))
            suffix = chances[depth - 1][shorter]
        else:
            suffix = np.full(len(pairs), 1 / SYMBOLS)
        chances.append((n + _SMOOTHING * suffix) / (total[of] + _SMOOTHING))
        gain = np.add.reduceat(n * np.log(n / total[of] / suffix), first) if len(n) else total
        gains.append(gain - penalty * np.bincount(of, minlength=len(context)))
        contexts.append(context)
        weights.append(_SMOOTHING / (total + _SMOOTHING))
    needed = np.empty(0, np.uint64)
    for depth in range(len(counts) - 1, -1, -1):
        keep = (gains[depth] > 0) | np.isin(contexts[depth], needed) | (depth == 0)
        contexts[depth], weights[depth] = contexts[depth][keep], weights[depth][keep]
        needed = np.unique(contexts[depth] & np.uint64((1 << 8 * max(0, depth - 1)) - 1))
    kept = [np.isin(pairs >> np.uint64(8), c) for (pairs, _), c in zip(counts, contexts)]
    return SuffixTree(contexts, [np.log10(w) for w in weights], [pairs[k] for (pairs, _), k in zip(counts, kept)],
                      [np.log10(p[k]) for p, k in zip(chances, kept)], float(np.log10(1 / SYMBOLS)))


def _count(training: DataFrame) -> DataFrame:
    """(kind, key, n) over all training documents: how often each word and each context with its next symbol occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {_TOKEN: [], _CONTEXT: []}

        def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
            keys, times = (np.concatenate(x) for x in zip(*held[kind]))
            distinct, of = np.unique(keys, return_inverse=True)
            return distinct, np.bincount(of, weights=times).astype(np.int64)

        for batch in batches:
            texts = [words_of(t.as_py()) for t in batch.column(0)]
            for a, b in _batches_of(texts):
                held[_TOKEN].append(np.unique(np.concatenate([_hashes(w) for w in texts[a:b]]), return_counts=True))
                for _, grams in _grams(texts[a:b]):
                    held[_CONTEXT].append(np.unique(grams.view(np.int64), return_counts=True))
                for kind in held:
                    if len(held[kind]) >= 16:
                        held[kind] = [merged(kind)]
        for kind in held:
            if held[kind]:
                keys, times = merged(kind)
                for at in range(0, len(keys), 100_000):
                    part = keys[at:at + 100_000]
                    yield pa.record_batch([pa.array(np.full(len(part), kind, np.int32)), pa.array(part),
                                           pa.array(times[at:at + 100_000])], names=["kind", "key", "n"])

    return training.mapInArrow(run, "kind int, key bigint, n bigint").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _candidates(contexts: DataFrame, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of all candidate contexts by depth; their number is bounded by DEPTH times total / least."""
    depths = F.array(*[F.struct(F.lit(d).alias("depth"), F.col("key").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1)).alias("pair"))
                       for d in range(DEPTH + 1)])
    pairs = contexts.select("n", F.explode(depths).alias("x")).groupBy("x.depth", "x.pair").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs.withColumn("context", F.shiftright("pair", 8)), "contexts")
    frequent = pairs.groupBy("depth", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= least)
    table = pairs.join(frequent, ["depth", "context"], "left_semi").select("depth", "pair", "n").toPandas()
    table = table.sort_values(["depth", "pair"])
    return [(part["pair"].to_numpy(np.uint64), part["n"].to_numpy(np.float64))
            for part in (table[table["depth"] == d] for d in range(DEPTH + 1))]


def score_documents(docs: DataFrame, training: DataFrame, least_share: float = 5e-6, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document with its word counts, unigram score and suffix-tree score (log10).

    Columns: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. The unigram score
    adds one to every count; ``n_known`` counts the tokens that training documents hold.
    """
    limit_batches(docs.sparkSession)
    counts = materialize(_count(training.select(F.col(text_col).alias("text"))), "counts")
    tokens = counts.where(F.col("kind") == _TOKEN).select(F.col("key").alias("token"), F.col("n").alias("known"))
    contexts = counts.where(F.col("kind") == _CONTEXT)
    n_tokens, vocabulary = (x or 0 for x in tokens.agg(F.sum("known"), F.count(F.lit(1))).first())
    positions = contexts.agg(F.sum("n")).first()[0] or 0
    tree = grow_tree(_candidates(contexts, least_share * positions))
    frequent = tokens.where(F.col("known") >= least_share * n_tokens).toPandas().sort_values("token")
    shared = docs.sparkSession.sparkContext.broadcast(
        (tree, frequent["token"].to_numpy(np.int64), frequent["known"].to_numpy(np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, frequent_tokens, known = shared.value
        for batch in batches:
            texts = [words_of(t.as_py()) for t in batch.column(1)]
            for a, b in _batches_of(texts):
                scores = np.zeros(b - a)
                for owner, grams in _grams(texts[a:b]):
                    distinct, of = np.unique(grams, return_inverse=True)
                    scores += np.bincount(owner, weights=states.score(distinct)[of], minlength=b - a)
                hashes = [_hashes(words) for words in texts[a:b]]
                n = np.array([len(h) for h in hashes])
                first = np.cumsum(n) - n
                every = np.concatenate(hashes)
                at, there = _find(frequent_tokens, every)
                counted = np.where(there, known[at] if len(known) else 0.0, 0.0)
                rare = [h[~t] for h, t in zip(hashes, np.split(there, first[1:]))]
                yield pa.record_batch([batch.column(0)[a:b], pa.array(n), pa.array(np.add.reduceat(there.astype(np.int64), first)),
                                       pa.array(np.add.reduceat(np.log10(counted + 1), first)), pa.array(scores), pa.array(rare, pa.list_(pa.int64()))],
                                      names=["doc_id", "n_tokens", "n_frequent", "frequent_log", "score", "rare"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scored = materialize(source.mapInArrow(run, "doc_id bigint, n_tokens bigint, n_frequent bigint, frequent_log double, "
                                                "score double, rare array<bigint>")
                         .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("token"))
            .join(tokens.where(F.col("known") < least_share * n_tokens), "token")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("known") + 1)).alias("rare_log")))
    none = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", none)).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("rare_log", none.cast("double"))
         - F.col("n_tokens") * F.log10(F.lit(float(n_tokens + vocabulary + 1)))).alias("base_score"), "score")
