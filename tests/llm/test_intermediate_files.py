"""Steps that were read for the last time leave no files behind."""

import glob
import os
import time

from pyspark.sql import functions as F

from cadastra.llm import line_dedup, passage_dedup, shingle_join
from cadastra.session import checkpoint_root, materialize


def test_similarity_join_keeps_no_shingles(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    held = lambda: {p for name in ("shingles", "classes", "able-classes") for p in glob.glob(f"{root}/{name}-*/data")}
    before = held()
    texts = ["one two three four five six seven eight", "one two three four five six seven eight nine", "ten eleven twelve"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in shingle_join.link_documents(docs).collect()} == {0: 0, 1: 0, 2: 2}
    assert held() == before


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}


def test_written_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counted = materialize(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), "counted")
    for _ in range(100):  # files go in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left
    assert counted.count() == 10


def test_passage_removal_keeps_no_strips(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    held = lambda: {p for name in ("copied-chunks", "first-copies", "strips", "distinct-strips") for p in glob.glob(f"{root}/{name}-*/data")}
    before = held()
    shared = "a passage of more than fifty bytes that both of the documents hold. "
    docs = spark.createDataFrame([(1, shared + "first"), (2, "second " + shared)], "doc_id long, text string")
    kept = {r.doc_id: bytes(r.text).decode() for r in passage_dedup.drop_repeated_passages(docs).collect()}
    assert kept == {1: shared + "first", 2: "second "}
    assert held() == before


def test_filters_are_gone_when_documents_are_joined(spark, monkeypatch):
    sent = []
    send = type(spark.sparkContext).broadcast

    def noted(context, value):
        sent.append(send(context, value))
        return sent[-1]

    monkeypatch.setattr(type(spark.sparkContext), "broadcast", noted)
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three")], "doc_id long, text string")
    shingle_join.link_documents(docs)
    line_dedup.drop_shared_lines(docs)
    assert len(sent) == 3 and not any(os.path.exists(b._path) for b in sent)
