"""Tool calls in chat transcripts: linked to their results, ordered, validated and serialised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import staged

#: Parameter types of a tool schema, by the type names that Spark reports for JSON values.
JSON_TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "VOID": "null"}


def json_type(value: Column) -> Column:
    """``string``, ``integer``, ``number``, ``boolean``, ``null``, ``array`` or ``object`` for a JSON value."""
    told = F.schema_of_variant(value)
    known = F.coalesce(*[F.when(told == name, F.lit(kind)) for name, kind in JSON_TYPES.items()])
    nested = F.when(told.startswith("ARRAY"), "array").when(told.startswith("OBJECT"), "object").otherwise("number")
    return F.coalesce(known, nested)


def reached(found: Column, step: Column) -> Column:
    """The JSON values one ``step`` below the values ``found``: a member's name, or ``[]`` for all items of a list."""
    items = F.flatten(F.transform(found, lambda v: F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array().cast("array<variant>"))))
    members = F.transform(found, lambda v: F.try_element_at(F.try_variant_get(v, "$", "map<string,variant>"), step))
    return F.when(step == "[]", items).otherwise(F.filter(members, lambda v: v.isNotNull()))


def values_at(arguments: Column, steps: Column) -> Column:
    """All values that a path of ``steps`` leads to; none if there is nothing."""
    return F.aggregate(steps, F.array(arguments), reached)


def steps_of(path: Column) -> Column:
    """``rows[].id`` as the steps ``rows``, ``[]`` and ``id``."""
    return F.filter(F.split(F.replace(path, F.lit("[]"), F.lit(".[]")), r"\."), lambda step: step != "")


def argument_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a JSON object of arguments under ``parameters(name, type, required, allowed)``; empty if nothing."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")

    def above(p: Column) -> Column:
        return F.slice(steps_of(p["name"]), F.lit(1), F.size(steps_of(p["name"])) - 1)

    def fault(p: Column) -> Column:
        found = values_at(arguments, steps_of(p["name"]))
        holders = F.filter(values_at(arguments, above(p)), lambda v: json_type(v) == "object")
        fits = F.forall(found, lambda v: (json_type(v) == p["type"]) | ((p["type"] == "number") & (json_type(v) == "integer")))
        listed = F.forall(found, lambda v: F.coalesce(F.array_contains(p["allowed"], F.try_variant_get(v, "$", "string")), p["allowed"].isNull()))
        lacking = p["required"] & ~p["name"].endswith("[]") & (F.size(found) < F.size(holders))
        return F.when(lacking, F.concat(F.lit("missing "), p["name"])).when(~fits, F.concat(F.lit("wrong type of "), p["name"])).when(
            ~listed, F.concat(F.lit("value not allowed for "), p["name"])
        )

    def strange(holder: Column) -> Column:
        known = F.transform(F.filter(parameters, lambda p: above(p) == holder), lambda p: F.element_at(steps_of(p["name"]), -1))
        names = F.flatten(F.transform(values_at(arguments, holder), lambda v: F.coalesce(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")), F.array().cast("array<string>"))))
        path = F.replace(F.array_join(F.concat(holder, F.array(F.lit(""))), "."), F.lit(".[]"), F.lit("[]"))
        unknown = F.when(F.element_at(known, -1) == "[]", F.array().cast("array<string>")).otherwise(F.array_except(names, known))
        return F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), path, name))

    holders = F.array_distinct(F.transform(parameters, above))
    found = F.concat(F.array_compact(F.transform(parameters, fault)), F.flatten(F.transform(holders, strange)))
    return F.when(given.isNull(), F.array(F.lit("not a JSON object"))).when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(found)


#: Longer than any chain of calls; distances along a cycle stop growing here.
ENDLESS = 1 << 40


def call_levels(calls: DataFrame) -> DataFrame:
    """Add ``level`` to ``calls(conv_id, call_id, needs)``: the longest chain of calls that must run before.

    ``needs`` is an array of call identifiers; those that are not in the conversation
    are ignored. The level is null within a cycle and for calls that wait for one.

    Each round settles the calls that wait for settled ones alone. A call that waits for
    one other call is passed over: what waits for it looks at that other call instead,
    so a chain of n calls takes log n rounds. Only waiting calls are written again,
    and the rounds end when none was settled.
    """
    key = ["conv_id", "call_id"]
    there = calls.select("conv_id", F.col("call_id").alias("up"))
    wanted = calls.select(*key, F.explode(F.array_distinct("needs")).alias("up")).join(there, ["conv_id", "up"])
    wanted = wanted.groupBy(*key).agg(F.collect_list(F.struct("up", F.lit(1).cast("long").alias("steps"))).alias("waits"))
    free = F.array().cast("array<struct<up:string,steps:bigint>>")
    state = staged(calls.select(*key).join(wanted, key, "left").select(*key, F.lit(0).cast("long").alias("level"), F.coalesce("waits", free).alias("waits")), "calls")
    settled, waiting, left = state.where("size(waits) = 0"), state.where("size(waits) > 0"), None
    while (now := waiting.count()) and now != left:
        left = now
        above = settled.union(waiting).select("conv_id", F.col("call_id").alias("up"), F.col("level").alias("_level"), F.col("waits").alias("_waits"))
        edges = waiting.select(*key, "level", F.explode("waits").alias("w")).select(*key, "level", "w.*").join(above, ["conv_id", "up"])
        passed = F.size("_waits") == 1
        onward = edges.select(
            *key, F.greatest("level", F.least(F.col("_level") + F.col("steps"), F.lit(ENDLESS))).alias("level"),
            F.when(passed, F.col("_waits")[0]["up"]).when(F.size("_waits") > 1, F.col("up")).alias("up"),
            F.when(passed, F.least(F.col("steps") + F.col("_waits")[0]["steps"], F.lit(ENDLESS))).otherwise(F.col("steps")).alias("steps"),
        )
        each = onward.groupBy(*key, "up").agg(F.max("level").alias("level"), F.max("steps").alias("steps"))
        waits = F.collect_list(F.when(F.col("up").isNotNull(), F.struct("up", "steps"))).alias("waits")
        state = staged(each.groupBy(*key).agg(F.max("level").alias("level"), waits), "calls")
        settled, waiting = settled.union(state.where("size(waits) = 0")), state.where("size(waits) > 0")
    return calls.join(settled.select(*key, "level"), key, "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join each tool call with its result and write both as one canonical JSON line.

    Inputs: ``calls(conv_id, turn, call_id, after, name, arguments)``, where
    ``after`` names the call whose result this one uses, or is an array of such
    calls, or null; ``results(conv_id, turn, call_id, content)``; ``schemas(name,
    parameter, type, required)``, one row per parameter, and if wanted ``allowed``,
    an array of the values it may have. ``filter.from`` is a member of the object
    ``filter``, and ``rows[].id`` one of each object in the list ``rows``; a member
    is only required where its object is there.

    Returns one row per call: ``conv_id, level, turn, call_id, name, faults,
    line``. Sorting a conversation by ``level, turn, call_id`` puts every call
    after the one it depends on. ``faults`` lists wrong arguments, a missing
    result, a result from an earlier turn and dependency cycles; it is empty for
    a sound call. ``line`` has sorted keys and no spaces, and is null unless the
    arguments are a JSON object.

    Calls without conversation or identifier are dropped. Of calls or results
    that repeat an identifier, the earliest counts (ties: the smallest content).
    Other columns are ignored; no calls give no rows.
    """
    key = ["conv_id", "call_id"]
    first_call = F.min(F.struct("turn", F.col("name").alias("tool"), "arguments", "after")).alias("c")
    once = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(first_call).select(*key, "c.*")
    needs = F.col("after") if dict(once.dtypes)["after"].startswith("array") else F.array("after")
    levelled = call_levels(staged(once.withColumn("needs", F.array_compact(F.coalesce(needs, F.array().cast("array<string>")))), "tool_calls"))
    answers = results.groupBy(*key).agg(F.min(F.struct(F.col("turn").alias("answered"), "content")).alias("r")).select(*key, "r.*", F.lit(True).alias("has_result"))
    allowed = F.col("allowed") if "allowed" in schemas.columns else F.lit(None).cast("array<string>")
    parameter = F.struct(F.col("parameter").alias("name"), "type", "required", allowed.alias("allowed"))
    tools = schemas.groupBy(F.col("name").alias("tool")).agg(F.sort_array(F.collect_list(parameter)).alias("parameters"))
    linked = levelled.join(answers, key, "left").join(tools, "tool", "left").withColumn("parsed", F.try_parse_json("arguments"))
    faults = F.concat(
        argument_faults(F.col("parsed"), F.col("parameters")),
        F.array_compact(F.array(
            F.when(F.col("has_result").isNull(), "no result"),
            F.when(F.col("answered") < F.col("turn"), "result before call"),
            F.when(F.col("level").isNull(), "dependency cycle"),
        )),
    )
    line = F.to_json(F.struct("after", F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")))
    is_object = F.try_variant_get("parsed", "$", "map<string,variant>").isNotNull()
    return linked.select("conv_id", "level", "turn", "call_id", F.col("tool").alias("name"), faults.alias("faults"), F.when(is_object, line).alias("line"))
