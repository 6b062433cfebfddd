"""Linking of tool calls in chats to their results, checked and written as canonical JSON.

Calls and results meet in one hash join on the conversation's and the call's identifiers. A call may build on an
earlier one; its ``depth`` counts the calls it rests on, so sorting a chat by depth puts every
call after those it needs. Depths are found by pointer doubling: each pass looks twice as far
up the chains, and a chain of a thousand calls takes ten passes. Arguments are checked
against the tool's declared parameters. Everything is a DataFrame expression or a join; no
chat is gathered in one task, however many calls it holds.

Canonical JSON has sorted keys and no blanks. Fractions lose their trailing zeros; a number with an
exponent is written as a fraction, so 1e2 becomes 100.0 while 100 stays an integer.

Edge cases: calls repeated under one id count once, and so do results (the smallest output
stays); a call without an id is kept but links with nothing; ``arguments`` that are no JSON
object, NULL included, give the problem ``arguments: not an object``; calls that wait for each
other in a circle have no depth and the problem ``after: circular``; an ``after`` that names
no call counts as none; empty tables give an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.session import materialize

# Declared type -> what Spark calls the value found in a JSON document.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, depth, name, has_result, problems, record``.

    ``calls(conv_id, call_id, name, arguments, after)``: ``after`` is the id of the call it
    builds on, or NULL. ``results(conv_id, call_id, output)``. ``schemas(name, parameter, type,
    required)``: one row per parameter, NULL for a tool without any; types as in ``TYPES``.
    """
    nameless = F.when(F.col("call_id").isNull(), F.xxhash64("name", "arguments", "after"))
    calls = (calls.groupBy("conv_id", "call_id", nameless.alias("nameless"))
             .agg(F.min(F.struct("name", "arguments", "after")).alias("c"))
             .select("conv_id", "call_id", "c.name", "c.arguments", "c.after"))
    outputs = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min("output").alias("output"), F.lit(True).alias("has_result"))
    depths = _depths(calls)
    declared = schemas.groupBy("name").agg(F.sort_array(F.collect_set(F.when(
        F.col("parameter").isNotNull(), F.struct("parameter", "type", "required")))).alias("parameters"))
    linked = (calls.join(outputs, ["conv_id", "call_id"], "left").join(depths, ["conv_id", "call_id"], "left")
              .join(declared, "name", "left")
              .withColumn("has_result", F.coalesce("has_result", F.lit(False)))
              .withColumn("depth", F.when(F.coalesce("circular", F.lit(False)), None).otherwise(F.coalesce("depth", F.lit(0))))
              .withColumn("json", F.try_parse_json("arguments")))
    given = F.when(F.schema_of_variant("json").startswith("OBJECT"), F.try_variant_get("json", "$", "map<string,variant>"))
    checked = linked.withColumn("given", given).withColumn("problems", _problems())
    record = F.to_json(F.struct(F.col("json").alias("arguments"), "depth", F.col("call_id").alias("id"), "name",
                                F.col("problems"), F.col("output").alias("result")))
    return checked.select("conv_id", "call_id", "depth", "name", "has_result", "problems", record.alias("record"))


def _problems() -> Column:
    """What is wrong with a call, in fixed order; empty for a valid one."""
    def judge(p: Column) -> Column:
        value = F.element_at("given", p["parameter"])
        kind = F.schema_of_variant(value)
        fits = F.lit(False)
        for name, pattern in TYPES.items():
            fits = fits | ((p["type"] == name) & kind.rlike(f"^({pattern})$"))
        return F.when(value.isNull() | (kind == "VOID"), F.when(p["required"], F.concat(p["parameter"], F.lit(": missing")))) \
            .when(~fits, F.concat(p["parameter"], F.lit(": not of type "), p["type"]))

    known = F.transform("parameters", lambda p: p["parameter"])
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys("given"), known)), lambda k: F.concat(k, F.lit(": unknown")))
    of_arguments = F.when(F.col("given").isNull(), F.array(F.lit("arguments: not an object"))) \
        .when(F.col("parameters").isNull(), F.array(F.lit("name: unknown tool"))) \
        .otherwise(F.concat(F.transform("parameters", judge), unknown))
    circular = F.when(F.col("depth").isNull(), F.array(F.lit("after: circular"))).otherwise(F.array().cast("array<string>"))
    return F.array_compact(F.concat(of_arguments, circular))


def _depths(calls: DataFrame) -> DataFrame:
    """``depth`` of each call that builds on another one, and whether it is ``circular``."""
    known = calls.where("call_id is not null").select("conv_id", "call_id", "after")
    there = known.select("conv_id", F.col("call_id").alias("after"))
    # above: the call `depth` steps up the chain; NULL once the top is reached
    steps = materialize(known.join(there, ["conv_id", "after"]).select(
        "conv_id", "call_id", F.col("after").alias("above"), F.lit(1).cast("long").alias("depth")), "depths")
    waiting = steps.count()
    while waiting:
        higher = steps.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"))
        steps = materialize(steps.join(higher, ["conv_id", "above"], "left").select(
            "conv_id", "call_id", F.col("next").alias("above"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        left = steps.where("above is not null").count()
        if left == waiting:  # every chain with a top moves on in each pass: only circles are left
            break
        waiting = left
    return steps.select("conv_id", "call_id", "depth", F.col("above").isNotNull().alias("circular"))
