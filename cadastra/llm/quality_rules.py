"""Quality rules of documents kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit
per failed rule, so a policy is only a mask over the bits: another version of the policy,
or the question what a single rule removes on its own, needs no second look at the texts.

Everything is a DataFrame expression on one row at a time: no shuffle, no Python, and a
very long text costs n·log(n) in its number of words.

Edge cases: a NULL text measures as an empty one (no words, fails ``few_words``); repeated
rows are measured each; an empty table gives an empty ledger; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
_GAP = "[\\x20\\x09-\\x0D]+"

# Rule name -> the condition under which a document fails it, over the measurements.
# The position in this table is the rule's bit: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "2 * n_upper > word_chars",
}

# Versioned policies: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "word_length", "symbols", "repeated_lines", "shouting"),
}


def policy_mask(policy: str) -> int:
    """Bits of the rules that a policy enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measurements and ``failures``, one bit for each failed rule.

    Words are runs of characters other than space and U+0009 to U+000D. ``n_repeat_words``
    counts the words lying in a three-word window that the text holds twice or more;
    ``n_dup_lines`` the lines with a word that repeat an earlier line.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    body = F.btrim("text", F.lit(BLANKS))
    split = text.select(
        "doc_id", "text",
        F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, _GAP)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"))
    # neighbours are zipped, not looked up by position, so a window costs the same anywhere
    words = F.transform("words", lambda w: F.xxhash64(w))
    hashed_words = split.select("*", words.alias("h"))
    windows = F.slice(F.zip_with(F.zip_with("h", F.slice("h", 2, F.size("h")), lambda a, b: F.xxhash64(a, b)),
                                 F.slice("h", 3, F.size("h")), lambda ab, c: F.xxhash64(ab, c)),
                      F.lit(1), F.greatest(F.size("h") - 2, F.lit(0)))
    hashed = hashed_words.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.char_length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # most texts repeat no window: only the others sort theirs
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = hashed.withColumn("placed", F.when(some, F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # equal hashes are neighbours now: every member of a run is a repeated window
    repeated = F.filter(F.zip_with("placed", F.slice("placed", 2, F.size("placed")),
                                   lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
                        lambda pair: pair.isNotNull())
    starts = sorted_windows.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(repeated))))
    # each repeated window adds the words up to the next one's start, three at most
    covered = F.aggregate(
        F.zip_with("starts", F.slice("starts", 2, F.size("starts")), lambda a, b: F.least(F.lit(3), b - a)),
        F.lit(0).cast("long"), lambda n, step: n + step)
    measured = starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    bits = sum((F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
                for bit, rule in enumerate(RULES.values())), F.lit(0).cast("long"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines",
                           "n_repeat_words", bits.alias("failures"))


def apply_policy(entries: DataFrame, policy: str) -> Column:
    """Whether a ledger entry passes every rule of ``policy``."""
    return entries["failures"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy removes: ``n_failed`` documents, and ``n_only`` by no other rule.

    The ledger is first counted by its bits, so this reads one small table whatever the
    number of documents.
    """
    mask = policy_mask(policy)
    counts = (entries.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits"))
              .groupBy("bits").agg(F.count(F.lit(1)).alias("n")))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                      for r in POLICIES[policy]])
    return (counts.select("bits", "n", F.explode(rules).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only")))
