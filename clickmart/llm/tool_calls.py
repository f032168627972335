"""Linking tool calls in chats to their results, in an order that can be replayed."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None),
}


_KEYWORDS = {"type", "enum", "minimum", "maximum", "minLength", "properties", "required", "additionalProperties", "items"}
_NOTES = {"$schema", "$id", "$comment", "title", "description", "default", "examples"}


def storable(text: str) -> str:
    """The text with half surrogate pairs, which UTF-8 can't hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical_json(value: object) -> str:
    """One text for equal values: keys sorted, no spaces, whole numbers without a fraction.

    Half surrogate pairs, as in cut-off text, stay escaped. Raises ValueError
    for NaN and infinity, which JSON doesn't have.
    """

    def plain(v: object) -> object:
        if isinstance(v, dict):
            return {k: plain(v[k]) for k in sorted(v, key=lambda k: k.encode("utf-16-be", "surrogatepass"))}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() and abs(v) < 2**53 else v

    return storable(json.dumps(plain(value), ensure_ascii=False, allow_nan=False, separators=(",", ":")))


def check_schema(schema: object, where: str) -> None:
    """Raise ValueError if a schema has anything that ``schema_errors`` doesn't know, so that no check is skipped silently."""
    if not isinstance(schema, dict):
        raise ValueError(f"{where}: a schema must be an object")
    if unknown := schema.keys() - _KEYWORDS - _NOTES:
        raise ValueError(f"{where}: unsupported schema keywords {sorted(unknown)}")
    if not set(_kinds(schema)) <= _TYPES.keys():
        raise ValueError(f"{where}: unknown type {schema['type']!r}")
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"{where}: additionalProperties must be true or false")
    for name, inner in schema.get("properties", {}).items():
        check_schema(inner, f"{where}.{name}")
    if "items" in schema:
        check_schema(schema["items"], f"{where}[]")


def _kinds(schema: dict) -> list[str]:
    kind = schema.get("type", [])
    return [kind] if isinstance(kind, str) else kind


def _is_kind(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def schema_errors(value: object, schema: dict, where: str = "arguments") -> list[str]:
    """What in ``value`` breaks a JSON schema.

    Knows type (one or a list), enum, minimum, maximum, minLength, properties,
    required, additionalProperties (true or false) and items.
    """
    kinds = _kinds(schema)
    if kinds and not any(_is_kind(value, kind) for kind in kinds):
        return [f"{where}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{where}: not an allowed value")
    if _is_kind(value, "number") and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        errors.append(f"{where}: out of range")
    if isinstance(value, str) and len(value) < schema.get("minLength", 0):
        errors.append(f"{where}: too short")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{where}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{where}.{name}")
            elif not schema.get("additionalProperties", True):
                errors.append(f"{where}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        errors += [e for i, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{where}[{i}]")]
    return errors


def call_levels(calls: DataFrame) -> DataFrame:
    """How many calls stand above each one: conv_id, call_id, level; NULL in or below a circle.

    ``calls`` has conv_id, call_id (unique in its chat) and parent_id. Each
    round doubles the distance that a call has looked up, so a chain of a
    million calls takes 20 rounds, whatever chat they are in.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("_known"))
    linked = calls.where("parent_id IS NOT NULL").join(ids, ["conv_id", "parent_id"])
    tops = calls.join(linked, ["conv_id", "call_id"], "left_anti")
    climbing = linked.select("conv_id", "call_id", F.col("parent_id").alias("up"), F.lit(1).cast("long").alias("level"))
    known = stored(
        climbing.unionByName(tops.select("conv_id", "call_id", F.lit(None).cast("string").alias("up"), F.lit(0).cast("long").alias("level"))),
        "tool-calls",
    )
    for _ in range(max(1, known.count()).bit_length() + 1):
        climbing = known.where("up IS NOT NULL")
        if climbing.isEmpty():
            break
        above = known.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_level"))
        higher = climbing.join(above, ["conv_id", "up"]).select(
            "conv_id", "call_id", F.col("_up").alias("up"), (F.col("level") + F.col("_level")).alias("level")
        )
        known = stored(known.where("up IS NULL").unionByName(higher), "tool-calls")
    return known.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _apart(*content: str) -> Column:
    """NULL within a chat; rows without conv_id may come from different chats, so it sets each of them apart."""
    return F.when(F.col("conv_id").isNull(), F.xxhash64(*content)).alias("apart")


def _numbered(calls: DataFrame) -> DataFrame:
    """Merge exact repeats and give each call its number among those of its id and turn, and a key unique in its chat.

    ``calls`` has conv_id, call_id and call (turn, place and content). A call
    without a turn counts as the first of its chat. Ranking before merging lets
    both use one shuffle.
    """
    same_id = Window.partitionBy("conv_id", "call_id", "apart", "asked").orderBy("call")
    return (
        calls.select("*", _apart("call"), F.coalesce("call.turn", F.lit(-(2**63))).alias("asked"))
        .withColumn("nth", F.dense_rank().over(same_id))
        .distinct()
        .withColumn("key", F.concat_ws(":", "asked", "nth", "call_id"))
    )


def _paired(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Give each numbered call the answer that follows it before its id is called again.

    Each answer first learns which turn's calls of its id it belongs to and its
    number among their answers; then calls and answers with equal ids, turns and
    numbers are joined. One row per call or left-over answer: conv_id, call_id, level, call, answer,
    asked (the turn that called the id, NULL for answers before any call) and
    contested (whether that turn's calls have any answer). An answer without a
    turn counts as the last of its chat; exact repeats are merged.
    """
    own_id = ["conv_id", "call_id", "apart"]
    events = calls.select(*own_id, F.col("asked").alias("at"), "asked").distinct().unionByName(
        answers.select("conv_id", "call_id", _apart("answer"), F.coalesce("answer.turn", F.lit(2**63 - 1)).alias("at"), "answer"), True
    )
    nth_answer = F.dense_rank().over(Window.partitionBy(*own_id, "asked").orderBy("answer"))
    results = (
        events.withColumn("asked", F.max("asked").over(Window.partitionBy(*own_id).orderBy("at")))
        .where("answer IS NOT NULL")
        .withColumn("nth", nth_answer)
        .select(*own_id, "asked", "nth", "answer")
        .distinct()
    )
    use = [*own_id, "asked", "nth"]
    asked, answered = calls.select(*use, "level", "call"), results.select(*(F.col(c).alias(f"_{c}") for c in use), "answer")
    same_use = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in use))
    one_side = F.col("call").isNotNull()
    return (
        asked.join(answered, same_use, "full")
        .select(*(F.when(one_side, F.col(c)).otherwise(F.col(f"_{c}")).alias(c) for c in use), "level", "call", "answer")
        .withColumn("contested", F.max(F.col("answer").isNotNull()).over(Window.partitionBy(*own_id, "asked")))
    )


def _with_parent_keys(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and parent_id with keys for ids: of the parent's calls, the latest before the child or else the first.

    ``calls`` has conv_id, call_id, parent_id, asked, place, nth and key.
    """
    parents = calls.select("conv_id", F.col("call_id").alias("id"), "asked", "place", "nth", "key")
    children = calls.where("parent_id IS NOT NULL").select(
        "conv_id", F.col("parent_id").alias("id"), "asked", "place", F.col("key").alias("child")
    )
    in_order = Window.partitionBy("conv_id", "id").orderBy("asked", "place", F.col("key").isNotNull(), "nth")
    latest = F.last("key", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earliest = F.first("key", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = parents.unionByName(children, True).select("conv_id", "child", F.coalesce(latest, earliest).alias("parent_id"))
    tops = calls.where("parent_id IS NULL").select("conv_id", F.col("key").alias("call_id"), "parent_id")
    return tops.unionByName(found.where("child IS NOT NULL").withColumnRenamed("child", "call_id"))


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join each tool call with its result and check its arguments.

    ``messages`` has conv_id, turn, text, tool_calls (array of id, parent_id,
    name, arguments) and tool_call_id (set where text is a tool's result).
    ``schemas`` has the JSON schema of each tool's arguments.

    Returns one row per call or result without a call: conv_id, level, turn,
    place, call_id, name, status, errors, event. Sorting a chat by level, turn,
    place, call_id and event puts every call after the one it came from. status is linked, invalid
    (errors says why), unanswered, unrequested, repeated, or circular where parents form a
    circle. event is canonical JSON with the arguments and the result.

    Only exact repeats are merged. A chat may use an id again: a result belongs
    to the latest turn that called its id, and a parent_id means the latest call
    of that id before the child. Calls that share an id within one turn take its
    results in order. What is then left over, a further call or a further
    result, is repeated. A call without an id is named after its turn and place
    and stays unanswered, as do calls without conv_id. Half surrogate pairs in
    arguments stay escaped in errors and event. An empty table gives an empty
    result, and other columns are ignored. Raises ValueError at once if a schema
    has keywords that can't be checked.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    turn = F.col("turn").cast("long").alias("turn")
    listed = messages.select("conv_id", turn, F.posexplode("tool_calls").alias("place", "call")).where("call IS NOT NULL")
    own_id = F.coalesce("call.id", F.concat_ws(":", F.lit("unnamed"), "turn", "place")).alias("call_id")
    content = F.struct("turn", "place", "call.name", "call.arguments", "call.parent_id").alias("call")
    calls = stored(_numbered(listed.select("conv_id", own_id, content)), "tool-calls")
    named = calls.where("conv_id IS NOT NULL").select("conv_id", "call_id", "call.parent_id", "asked", "call.place", "nth", "key")
    levels = call_levels(_with_parent_keys(named)).withColumnRenamed("call_id", "key")
    answers = messages.where("tool_call_id IS NOT NULL").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.struct(turn, "text").alias("answer")
    )
    linked = _paired(calls.join(levels, ["conv_id", "key"], "left"), answers).select(
        "conv_id",
        "level",
        F.when(F.col("call").isNotNull(), F.col("call.turn")).otherwise(F.col("answer.turn")).alias("turn"),
        F.col("call.place").cast("long").alias("place"),
        "call_id",
        "call.name",
        "call.arguments",
        F.col("call").isNotNull().alias("called"),
        F.col("answer").isNotNull().alias("answered"),
        F.col("answer.text").alias("result"),
        F.when(F.col("call").isNotNull(), F.col("contested")).otherwise(F.col("asked").isNotNull()).alias("repeated"),
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checked = [_checked(row, schemas) for row in batch.to_pylist()]
            status, errors, event = zip(*checked) if checked else ((), (), ())
            kept = ["conv_id", "level", "turn", "place", "call_id", "name"]
            made = [pa.array(status, pa.string()), pa.array(errors, pa.list_(pa.string())), pa.array(event, pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *made], [*kept, "status", "errors", "event"])

    id_type = messages.schema["conv_id"].dataType.simpleString()
    return linked.mapInArrow(
        check,
        f"conv_id {id_type}, level long, turn long, place long, call_id string, name string, "
        "status string, errors array<string>, event string",
    )


def _checked(row: dict, schemas: dict[str, dict]) -> tuple[str, list[str], str]:
    event = {"id": row["call_id"], "name": row["name"], "result": row["result"]}
    if not row["called"]:
        return "repeated" if row["repeated"] else "unrequested", [], canonical_json(event)
    try:
        event["arguments"] = json.loads(row["arguments"] or "null")
        event_json = canonical_json(event)
        schema = schemas.get(row["name"])
        errors = ["name: unknown tool"] if schema is None else [storable(e) for e in schema_errors(event["arguments"], schema)]
    except (ValueError, RecursionError) as error:
        errors, event_json = [f"arguments: {error}"], canonical_json(event | {"arguments": row["arguments"]})
    if row["level"] is None and row["conv_id"] is not None:
        return "circular", errors, event_json
    if errors:
        return "invalid", errors, event_json
    return "linked" if row["answered"] else "repeated" if row["repeated"] else "unanswered", errors, event_json
