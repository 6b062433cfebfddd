"""Jobs over the document tables: each reads its whole table and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm import (language_id, line_dedup, main_text, packing, passage_dedup, quality_rules, shingle_join, simhash,
                          source_mixing, suffix_tree_lm, token_alignment)
from cadastra.session import materialize


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def quality_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document under the current policy."""
    entries = quality_rules.ledger(documents(spark, base_dir))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.apply_policy(entries, "base")).alias("base_failed"),
        quality_rules.apply_policy(entries, "v1").alias("kept"), "failures")


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines found in ten documents or more are dropped everywhere: counts and digest of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, base_dir), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout of all documents in training sequences of 2,048 tokens, one row per piece."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces = materialize(packing.cut_pieces(documents(spark, base_dir), vocabulary, with_ids=False).drop("ids"), "pieces")
    return packing.pack(pieces, packing.random_groups(pieces))


def fingerprint_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How near each document's fingerprint stays when its last third is replaced, and how near its neighbour's is."""
    return simhash.compare_with_next(documents(spark, base_dir), simhash.replace_tail)


def language_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, never teaches the model."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def mixing_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in a mix where no source exceeds a quarter."""
    return source_mixing.mix(documents(spark, base_dir)).select("doc_id", "source", "weight", "block", "slot", "start", "in_mix")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more on five-word shingles."""
    return shingle_join.link_documents(documents(spark, base_dir))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suffix-tree and unigram scores of every document; a seventh of them, chosen by id, teaches neither."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = documents(spark, base_dir)
    scores = suffix_tree_lm.score_documents(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 bytes or more that an earlier document holds are removed: counts and digest of what stays."""
    kept = passage_dedup.drop_repeated_passages(documents(spark, base_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every stored web page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return main_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def tokenizer_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a byte-level and a sentencepiece vocabulary cut every document at the same bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_documents(documents(spark, base_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
