"""Conversations with tool calls as validated, canonical JSON. Built-in functions only.

Calls and results are hash-joined by their identifier within a conversation. Messages keep the order of their turns.
Behind a message come its calls, in an order in which each follows those it depends on, and behind each call comes its
result, wherever the log had it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from reelyard.llm.json_schema import Schema, find_violations
from reelyard.operators.skew import join_skewed
from reelyard.session import materialize

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
RESULT_ROLE = "tool"

_LAST_TURN = 2**63 - 1
_MESSAGES_PER_TURN = 4


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_part: int = 512
) -> DataFrame:
    """``(conv_id, first_turn, slice, n_messages, n_calls, n_linked, valid, problems, json)`` for each conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. It may also have ``tool_calls`` (see ``TOOL_CALLS``)
    and, for messages of the role ``tool``, the ``tool_call_id`` that they answer. ``tools`` maps each tool's name to
    the JSON Schema of its arguments.

    ``json`` is ``{"messages":[...]}`` with sorted keys and no white space, within arguments too. A faulty message is
    never dropped. It is listed in ``problems`` as ``(turn, call_id, problem)``: a call to an unknown tool, with
    arguments that are not JSON (kept as a string) or break their schema, without a result, or with a dependency that is
    cyclic or was not made before; a result without a call. An identifier belongs to its first call and first result;
    later ones are reported as duplicates and stay where they are.

    So that no row or task grows without bound, every ``turns_per_part`` turns begin a new row, and a range that is
    crowded with messages of equal turn is cut further. Order such rows by ``first_turn``, null last, and ``slice``.

    Null roles and texts are written as null. Null turns come last, and messages of one turn in a fixed order. Repeated
    rows count once. Rows without ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    messages = _with_sort_key(messages)
    is_result = col("role").eqNullSafe(RESULT_ROLE)
    calls = materialize(_explode_calls(messages))
    results = messages.filter(is_result).withColumn(
        "link", _call_join_key("tool_call_id")
    )
    links = materialize(_link_calls_to_results(calls, results))
    plain = _select_entries(
        messages.filter(~is_result),
        message=_to_json_object(content="text", role="role"),
    )
    entries = [
        plain,
        _build_call_entries(calls, links, tools),
        _build_result_entries(results, links),
        _find_unmet_dependencies(calls, links),
    ]
    return _serialise_conversations(
        _split_conversations(reduce(DataFrame.union, entries), messages, turns_per_part)
    )


def _with_sort_key(messages: DataFrame) -> DataFrame:
    """The known columns, and ``place``: the turn, a hash that orders equal turns, and the step within the message."""
    present = {name.lower() for name in messages.columns}
    optional = {"tool_calls": TOOL_CALLS_SCHEMA, "tool_call_id": "string"}
    known = messages.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        *(col(name).cast("string").alias(name) for name in ("role", "text")),
        *(
            (col(name) if name in present else lit(None)).cast(kind).alias(name)
            for name, kind in optional.items()
        ),
    )
    tie = xxhash64(
        isnull("role"),
        "role",
        isnull("text"),
        "text",
        to_json("tool_calls"),
        "tool_call_id",
    )
    return known.withColumn(
        "place",
        struct(
            _turn_nulls_last().alias("turn"), tie.alias("tie"), lit(0).alias("step")
        ),
    )


def _turn_nulls_last() -> Column:
    return coalesce("turn", lit(_LAST_TURN))


def _call_join_key(call_id: str) -> Column:
    return when(
        col(call_id).isNotNull(), _to_json_object(conversation="conv_id", id=call_id)
    )


def _to_json_object(**fields: Column | str) -> Column:
    columns = [
        (col(value) if isinstance(value, str) else value).alias(key)
        for key, value in sorted(fields.items())
    ]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _explode_calls(messages: DataFrame) -> DataFrame:
    """One row per call. Its step is odd, which leaves the next one for its result."""
    calling = messages.filter(size("tool_calls") > 0).withColumn(
        "ordered", _topological_order(col("tool_calls"))
    )
    rows = calling.select("*", posexplode("tool_calls").alias("index", "call"))
    position = array_position("ordered", col("index")).cast("int")
    rank = when(position > 0, position - 1).otherwise(size("ordered") + col("index"))
    return rows.select(
        "conv_id",
        "turn",
        "call.*",
        _call_join_key("call.id").alias("link"),
        col("place").withField("step", 2 * rank + 1).alias("place"),
        (position == 0).alias("cyclic"),
        array_except("call.depends_on", "tool_calls.id").alias("outside_needs"),
    )


def _topological_order(calls: Column) -> Column:
    """The indexes of a message's calls by Kahn's algorithm. Those on or behind a cycle never get free and are missing.

    Each pass strikes the calls that the last one freed from the needs of the others, and frees, in their given order,
    those that have no need left. Even one long chain thus costs only the square of its length.
    """

    def with_needs(call: Column, index: Column) -> Column:
        needs = coalesce(
            array_intersect(array_compact(call["depends_on"]), calls["id"]), array()
        )
        return struct(
            index.alias("index"), call["id"].alias("id"), needs.alias("needs")
        )

    def after_freeing(done: Column, waiting: Column) -> Column:
        free = F.filter(waiting, lambda call: size(call["needs"]) == 0)
        blocked = F.filter(waiting, lambda call: size(call["needs"]) > 0)
        return struct(
            concat(done, free["index"]).alias("done"),
            free["id"].alias("ids"),
            blocked.alias("blocked"),
        )

    def next_pass(last: Column, _: Column) -> Column:
        def relieved(call: Column) -> Column:
            return call.withField("needs", array_except(call["needs"], last["ids"]))

        waiting = transform(last["blocked"], relieved)
        return when(
            size(last["ids"]) > 0, after_freeing(last["done"], waiting)
        ).otherwise(last)

    first_pass = after_freeing(array().cast("array<int>"), transform(calls, with_needs))
    return aggregate(calls, first_pass, next_pass)["done"]


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Where each identifier is first called and first answered. Both sides have one row per key, so none is hot."""

    def first(rows: DataFrame, name: str) -> DataFrame:
        return (
            rows.filter(col("link").isNotNull())
            .groupBy("link")
            .agg(F.min("place").alias(name))
        )

    return first(calls, "called_at").join(
        first(results, "answered_at").hint("shuffle_hash"), "link", "left"
    )


def _select_entries(rows: DataFrame, **given: Column) -> DataFrame:
    """Rows in the shape from which conversations are put together."""
    columns = {
        "place": col("place"),
        "kind": lit("message"),
        "message": lit(None).cast("string"),
        "call_id": lit(None).cast("string"),
        "problems": array().cast("array<string>"),
    }
    return rows.select(
        "conv_id",
        "turn",
        *(column.alias(name) for name, column in (columns | given).items()),
    )


def _build_call_entries(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    rows = join_skewed(calls, links, "link", "left").withColumn(
        "parsed", try_parse_json("arguments")
    )
    breaches = when(col("parsed").isNull(), array(lit("arguments are not JSON")))
    for name, schema in tools.items():
        breaches = breaches.when(
            col("name") == name, find_violations(col("parsed"), schema)
        )
    linking = when(col("called_at") != col("place"), "duplicate call").when(
        isnull("answered_at"), "no result"
    )
    others = array_compact(array(linking, when(col("cyclic"), "cyclic dependency")))
    message = _to_json_object(
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        depends_on=array_sort(array_distinct(coalesce("depends_on", array()))),
        id="id",
        name="name",
        role=lit("tool_call"),
    )
    problems = concat(breaches.otherwise(array(lit("unknown tool"))), others)
    return _select_entries(
        rows, kind=lit("call"), message=message, call_id=col("id"), problems=problems
    )


def _build_result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    rows = join_skewed(results, links, "link", "left")
    is_linked = col("answered_at").eqNullSafe(col("place"))
    behind_call = col("called_at").withField("step", col("called_at.step") + 1)
    problem = when(isnull("called_at"), "result without call").when(
        ~is_linked, "duplicate result"
    )
    return _select_entries(
        rows,
        place=when(is_linked, behind_call).otherwise(col("place")),
        kind=when(is_linked, "linked").otherwise("message"),
        message=_to_json_object(content="text", id="tool_call_id", role="role"),
        call_id=col("tool_call_id"),
        problems=array_compact(array(problem)),
    )


def _find_unmet_dependencies(calls: DataFrame, links: DataFrame) -> DataFrame:
    """A problem for each call that depends on one that neither its own nor an earlier message makes."""
    needs = calls.select(
        "conv_id", "turn", "place", "id", explode("outside_needs").alias("needed")
    )
    looked_up = join_skewed(
        needs.withColumn("link", _call_join_key("needed")), links, "link", "left"
    )
    unmet = looked_up.filter(isnull("called_at") | (col("called_at") > col("place")))
    return _select_entries(
        unmet,
        kind=lit("note"),
        call_id=col("id"),
        problems=array(lit("unmet dependency")),
    )


def _split_conversations(
    entries: DataFrame, messages: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add ``part`` and ``slice``, which together with ``conv_id`` name a bounded run of a conversation."""

    def with_range(rows: DataFrame, turn: Column) -> DataFrame:
        numbered = rows.withColumn(
            "number", call_function("div", turn, lit(turns_per_part))
        )
        return numbered.withColumn(
            "range", _to_json_object(conversation="conv_id", number="number")
        )

    slices = ceil(F.count("*") / (turns_per_part * _MESSAGES_PER_TURN)).alias("slices")
    crowded = materialize(
        with_range(messages, _turn_nulls_last())
        .groupBy("range")
        .agg(slices)
        .filter(col("slices") > 1)
    )
    rows = join_skewed(with_range(entries, col("place.turn")), crowded, "range", "left")
    # Slices are ranges of the hash that orders equal turns, so they follow each other in that order.
    fraction = (shiftright("place.tie", 32) + 2**31) / 2**32
    return rows.withColumns(
        {
            "part": struct(
                "number", when(isnotnull("slices"), col("place.turn")).alias("turn")
            ),
            "slice": floor(fraction * coalesce("slices", lit(1))).cast("int"),
        }
    )


def _serialise_conversations(entries: DataFrame) -> DataFrame:
    entry = struct("place", "kind", "message", "turn", "call_id", "problems")
    parts = entries.groupBy("conv_id", "part", "slice").agg(
        sort_array(collect_set(entry)).alias("entries")
    )

    def listed(entry: Column) -> Column:
        where = [entry[name].alias(name) for name in ("turn", "call_id")]
        return transform(
            entry["problems"], lambda problem: struct(*where, problem.alias("problem"))
        )

    def count(kind: str) -> Column:
        return size(F.filter("entries.kind", lambda found: found == kind))

    texts = array_compact("entries.message")
    problems = flatten(transform("entries", listed))
    return parts.select(
        "conv_id",
        nullif(col("entries")[0]["place"]["turn"], lit(_LAST_TURN)).alias("first_turn"),
        "slice",
        size(texts).alias("n_messages"),
        count("call").alias("n_calls"),
        count("linked").alias("n_linked"),
        (size(problems) == 0).alias("valid"),
        problems.alias("problems"),
        concat(lit('{"messages":['), array_join(texts, ","), lit("]}")).alias("json"),
    )
