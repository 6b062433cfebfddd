"""Operators on documents against brute-force versions, over small rows made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.llm import (language_id, line_dedup, packing, passage_dedup, quality_rules, shingle_join, simhash,
                          source_mixing, suffix_tree_lm)

SCHEMA = "doc_id long, text string, lang string, source string, row string, slot string"
MARKED = "one text<|endoftext|>and another <|endoftext|>"  # holds a special token of the vocabulary
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards mix fifty jugs of ink "


def _rows():
    """Invented texts: copies, near copies, shared lines, blanks, NULLs, repeated ids and one long text."""
    rng = np.random.default_rng(3)
    words = ["river", "stone", "Cloud", "amber", "#tag", "été", "quill", "north", "ember", "lumen", "a", "of"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1, 160, 40)]
    texts += [texts[5], texts[5], texts[7] + " changed", PASSAGE * 2 + texts[9], texts[3] + "\n" + PASSAGE]
    texts += [f"Shared LINE\t\n own {i}\n  shared line" for i in range(12)]
    texts += [None, "", "   ", "\n\n", "a  b \n ", "x" * 500, " ".join(rng.choice(words, 6000))]
    rows = [(i, t, ["en", "fr", None][i % 3], ["s1", "s1", "s2", None][i % 4], "kept", "old") for i, t in enumerate(texts)]
    return rows + [rows[4], (None, texts[8], "en", "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _known():
    return [(r[0], r[1] or "") for r in _rows()]


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(docs, keep_first):
    got = line_dedup.drop_shared_lines(docs.where("doc_id is not null").distinct(), min_docs=10, keep_first=keep_first)
    assert {"row", "slot", "lang"} <= set(got.columns)
    rows = sorted({r for r in _known() if r[0] is not None})
    held = Counter(k for _, t in rows for k in set(line_dedup.line_keys(t.encode())) if k)
    want, seen = [], set()
    for doc_id, text in rows:
        lines, kept = text.split("\n"), []
        for line in lines:
            key = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r")).encode()
            if held[key] < 10 or (keep_first and key not in seen):
                kept.append(line)
            seen.add(key)
        want.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert sum(w[3] for w in want) == 24 - keep_first


@pytest.mark.parametrize("crowd", [2, 4096])
def test_repeated_passages(docs, monkeypatch, crowd):
    monkeypatch.setattr(passage_dedup, "CROWD", crowd)
    got = passage_dedup.drop_repeated_passages(docs.where("doc_id is not null"))
    first, want = {}, []
    for doc_id, text in sorted(r for r in _known() if r[0] is not None):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], doc_id) < doc_id:
                gone[k:k + 50] = True
        want.append((doc_id, len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes()))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.text)) for r in got.collect()) == want
    assert sum(w[2] for w in want) > 500


def test_near_copies(docs):
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in
                 shingle_join.link_documents(docs.where("doc_id is not null")).collect())
    rows = sorted(r for r in _known() if r[0] is not None)
    sets = []
    for _, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    assert got == sorted((rows[i][0], len(sets[i]), rows[label[i]][0]) for i in range(len(rows)))
    assert sum(a != c for a, _, c in got) >= 3


def test_quality_ledger(docs):
    entries = quality_rules.ledger(docs)
    want = []
    for doc_id, text in _known():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        want.append((doc_id or -1, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(covered)))
    got = [(r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in entries.collect()]
    assert sorted(got) == sorted(want)


def test_quality_ablation(docs):
    entries = quality_rules.ledger(docs)
    bits = [r.failures for r in entries.collect()]
    for row in quality_rules.ablation(entries, "v1").collect():
        bit = 1 << list(quality_rules.RULES).index(row["rule"])
        assert row.n_failed == sum(b & bit > 0 for b in bits) and row.n_only == bits.count(bit)


def test_fingerprints_of_neighbours(docs):
    got = simhash.compare_with_next(docs.where("doc_id is not null").distinct(), simhash.replace_tail).collect()
    rows = sorted({r for r in _known() if r[0] is not None}, reverse=True)
    want = {}
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = simhash.replace_tail(text, after)
        want[doc_id] = (len(text), hashlib.sha256(edited.encode()).hexdigest(), simhash.fingerprint(text).hex(),
                        simhash.likeness(simhash.fingerprint(text), simhash.fingerprint(after)))
    assert {r.doc_id: (r.n_chars, r.edited_sha256, r.fingerprint, r.near_next) for r in got} == want


def test_search_within_radius(spark):
    rng = np.random.default_rng(5)
    seeds = [int.from_bytes(rng.bytes(16)) for _ in range(20)]
    prints = {s ^ sum(1 << int(b) for b in set(rng.integers(0, 128, n))) for s in seeds for n in range(6)}
    names = sorted(f"{p:032x}" for p in prints)
    got = {(r.a, r.b) for r in simhash.near_fingerprints(spark.createDataFrame([(n,) for n in names], "fingerprint string"), 3).collect()}
    assert got == {(a, b) for a in names for b in names if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 3}


def test_mixing_keeps_every_source_within_a_block():
    given = {"a": 3, "b": 5, "c": 1, None: 11}
    done = Counter()
    for source, block, slot in source_mixing.fair_cycle(given):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - n * (slot + 1) / 20) < 1 for s, n in given.items())
    assert done == given


def test_mixing_places_every_document(docs):
    got = source_mixing.mix(docs, weights={"s1": 1, "s2": 1, None: 2}, block_bytes=500).collect()
    assert len(got) == len(_rows())
    slots = {(r.source, r.block): r.slot for r in got}
    assert len(set(slots.values())) == len(slots)
    taken = Counter()
    for r in got:
        taken[r.source] += r.in_mix * (len((r.text or "").encode()) + 1)
    longest = max(len((r[1] or "").encode()) for r in _rows())
    assert abs(taken["s1"] - taken["s2"]) <= longest + 1 and min(taken.values()) > 0


def test_sources_stay_near_their_share(spark):
    # at any point of the mix a source is off its share by two blocks and its longest document at most
    rng = np.random.default_rng(2)
    rows = [(i, "x" * int(n), "ab"[i % 3 == 0]) for i, n in enumerate(rng.integers(1, 400, 3000))] + [(9000, "y" * 5000, "a")]
    got = source_mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=1.0, block_bytes=1000, slots=100)
    laid, longest = {"a": 0, "b": 0}, 5001
    for r in sorted(got.collect(), key=lambda r: (r.slot, r.start)):
        laid[r.source] += len(r.text) + 1
        assert abs(laid[r.source] - r.weight * sum(laid.values())) <= 2 * 1000 + longest + 0.01 * sum(laid.values())


def test_language_of_held_out_texts(spark):
    made_up = {"aa": "th er on an re he in ed", "bb": "sch ung keit ver ich ein", "cc": "ció ñar os para que el"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join("".join(rng.choice(made_up[lang].split(), 3)) for _ in range(20)), lang)
            for i, lang in enumerate(list(made_up) * 60)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ! ½ ② Ⅷ", None), (902, "", "bb")], "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in language_id.predict(table, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]) > 0.95
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_language_model_scores(docs):
    got = suffix_tree_lm.score_documents(docs, docs.where("doc_id % 3 = 0")).collect()
    tokens = [(i, [*re.sub("[A-Z]", lambda m: m[0].lower(), t).split(), "\n"]) for i, t in _known()]
    counts = Counter(w for i, ws in tokens if i is not None and i % 3 == 0 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(ws), sum(counts[w] > 0 for w in ws), total,
                   round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 6)) for i, ws in tokens)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want


def test_suffix_tree_learns_word_order(spark):
    table = spark.createDataFrame([(i, PASSAGE * (i % 4 + 1)) for i in range(40)], "doc_id long, text string")
    got = suffix_tree_lm.score_documents(table.where("doc_id >= 30"), table.where("doc_id < 30")).collect()
    assert all(r.score > 0.5 * r.base_score for r in got)  # logarithms: half as unlikely in length


def test_suffix_tree_is_a_distribution(docs):
    grams = np.concatenate([g for _, g in suffix_tree_lm._grams([suffix_tree_lm.words_of(t) for _, t in _known()])])
    counts = []
    for depth in range(suffix_tree_lm.DEPTH + 1):
        pairs, n = np.unique(grams & np.uint64((1 << 8 * (depth + 1)) - 1), return_counts=True)
        counts.append((pairs, n.astype(float)))
    tree = suffix_tree_lm.grow_tree(counts)
    for gram in grams[::501]:
        every = (gram & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert abs((10 ** tree.score(every)).sum() - 1) < 1e-9


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = docs.unionByName(docs.limit(1).withColumn("text", F.lit(MARKED)))
    packed = packing.pack(packing.cut_pieces(docs, path, capacity=256), F.pmod(F.hash("doc_id"), F.lit(2)), capacity=256)
    rows = packed.collect()
    want = Counter()
    for text in [*(t for _, t in _known()), MARKED]:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        want.update(zlib.crc32(ids[i:i + 256].tobytes()) for i in range(0, len(ids), 256))
    assert Counter(r.ids_crc32 for r in rows) == want
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.9 * 256 * len(filled)
    sequences = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed, capacity=256).collect()}
    assert all(len(s) == 1024 for s in sequences.values())
    assert all(sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids) for r in rows)


def test_groups_of_pieces(spark):
    pieces = spark.range(20_000, numPartitions=2).selectExpr("id AS doc_id", "0L AS start")
    sizes = [r["count"] for r in pieces.groupBy(packing.random_groups(pieces)).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 1.1 * packing.GROUP_PIECES
    near = pieces.withColumn("g", packing.neighbour_groups()).groupBy("g").agg(F.max("doc_id") - F.min("doc_id"), F.count("*")).collect()
    assert all(r[1] == r[2] - 1 < packing.GROUP_PIECES for r in near)


def test_empty_tables(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [line_dedup.drop_shared_lines(nothing), passage_dedup.drop_repeated_passages(nothing),
               shingle_join.link_documents(nothing), quality_rules.ledger(nothing), source_mixing.mix(nothing),
               simhash.compare_with_next(nothing, simhash.replace_tail), simhash.near_fingerprints(simhash.fingerprints(nothing)),
               language_id.predict(nothing, language_id.fit(nothing)), suffix_tree_lm.score_documents(nothing, nothing),
               packing.pack(packing.cut_pieces(nothing, path), packing.random_groups(packing.cut_pieces(nothing, path)))]
    assert [r.count() for r in results] == [0] * len(results)
