"""Link tool calls in chats to their results, order and check them, and write canonical JSON.

Everything is expressed in Spark's own functions. JSON values are held as
variants, whose fields are sorted by name, so that equal arguments always give
the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import stored

CALLS = "struct<tool_calls: array<struct<id: string, name: string, arguments: string>>>"
RESULT = "struct<tool_call_id: string, content: string>"
KEY = ["conv_id", "call_id", "use"]  # an id may be used more than once

#: The JSON type of a variant, by the start of its Spark type.
_TYPE = """CASE WHEN schema_of_variant(value) = 'VOID' THEN 'null'
  WHEN schema_of_variant(value) LIKE 'OBJECT%' THEN 'object'
  WHEN schema_of_variant(value) LIKE 'ARRAY%' THEN 'array'
  WHEN schema_of_variant(value) = 'BIGINT' THEN 'integer'
  WHEN schema_of_variant(value) = 'BOOLEAN' THEN 'boolean'
  WHEN schema_of_variant(value) = 'STRING' THEN 'string' ELSE 'number' END"""


def tool_calls(messages: DataFrame) -> DataFrame:
    """A row for each call in assistant messages; ``use`` counts the calls of a conversation that share an id."""
    turns = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("position", "call"))
    return turns.where("call.id is not null").select(
        "conv_id", F.col("call.id").alias("call_id"), _use("call.id", "turn", "position", "call.name", "call.arguments"),
        "turn", "position", "call.name", "call.arguments")


def _use(key: str, *order: str) -> Column:
    return F.row_number().over(Window.partitionBy("conv_id", key).orderBy(*order)).alias("use")


def tool_results(messages: DataFrame) -> DataFrame:
    """A row for each answer in tool messages; ``use`` counts those with one id."""
    answers = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
    return answers.where("r.tool_call_id is not null").select(
        "conv_id", F.col("r.tool_call_id").alias("call_id"), _use("r.tool_call_id", "turn", "r.content"),
        F.col("turn").alias("result_turn"), F.col("r.content").alias("result"))


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """For each call with faulty arguments its errors, sorted.

    ``schemas`` has a row for each parameter of a tool: name, parameter, type
    (a JSON type) and required.
    """
    parsed = calls.select(*KEY, "name", F.try_parse_json("arguments").alias("value"))
    typed = parsed.withColumn("object", F.coalesce(F.expr(_TYPE) == "object", F.lit(False)))
    given = typed.where("object").select(*KEY, "name", F.explode(F.from_json(
        F.to_json("value"), "map<string, variant>")).alias("parameter", "value")).withColumn("given", F.expr(_TYPE))
    wanted = schemas.select("name", "parameter", "type", "required")
    kinds = given.join(wanted, ["name", "parameter"], "left").where(
        "type is null or not (given = type or (type = 'number' and given = 'integer'))").select(*KEY, F.when(
            F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter")).otherwise(
            F.concat("parameter", F.lit(" is "), "given", F.lit(", not "), "type")).alias("error"))
    missing = typed.where("object").join(wanted.where("required"), "name").join(
        given, [*KEY, "name", "parameter"], "left_anti").select(*KEY, F.concat(F.lit("missing "), "parameter").alias("error"))
    shapeless = typed.where("not object").select(*KEY, F.lit("arguments are no object").alias("error"))
    strange = calls.join(wanted.select("name").distinct(), "name", "left_anti").select(
        *KEY, F.lit("unknown tool").alias("error"))
    return kinds.unionAll(missing).unionAll(shapeless).unionAll(strange).groupBy(*KEY).agg(
        F.sort_array(F.collect_set("error")).alias("errors"))


def levels(calls: DataFrame) -> DataFrame:
    """The level of each call in an order in which it follows all calls that it uses.

    An argument uses another call's result by ``${its id}``, the first result where several calls share it. Calls that use
    none have level 0, others one more than the highest they use. Those in a
    circle, or behind one, have no level. Each pass places one more level, so
    the passes are as many as the longest chain of calls.
    """
    uses = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce("arguments", F.lit("")), F.lit(r"\$\{([^}]+)\}"), F.lit(1)))).alias("used"))
    known = calls.where("use = 1").select("conv_id", F.col("call_id").alias("used"))
    waiting = stored(uses.join(known, ["conv_id", "used"]), "tool-uses")
    placed = calls.select(*KEY).join(waiting.select(*KEY).distinct(), KEY, "left_anti").withColumn("level", F.lit(0))
    last, level = placed, 0
    while not waiting.isEmpty():
        level += 1
        free = last.where("use = 1").select("conv_id", F.col("call_id").alias("used"))
        left = stored(waiting.join(free, ["conv_id", "used"], "left_anti"), "tool-uses")
        last = stored(waiting.select(*KEY).distinct().join(left.select(*KEY).distinct(), KEY, "left_anti")
                      .withColumn("level", F.lit(level)), "tool-levels")
        if last.isEmpty():
            break
        placed, waiting = placed.unionAll(last), left
    return placed


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each tool call of each conversation with its result.

    ``messages`` has conv_id, turn, role and text. An assistant's text may be
    a JSON object with tool_calls (id, name, arguments), a tool's one with
    tool_call_id and content; other texts are passed over. Calls and results
    are joined by conversation and id. Where an id is used several times, the
    first call has the first result, the second the second, and so on.

    Returns conv_id, call_id, use (1 for the first call with this id), name, turn, level (calls sorted by level, turn
    and position follow all they depend on; null in a circle), position,
    answered, errors, and json: the linked call with sorted keys and no white
    space. A result without a call is a row with the error "no call".
    """
    calls = stored(tool_calls(messages), "tool-calls")
    linked = calls.join(tool_results(messages), KEY, "full").join(levels(calls), KEY, "left").join(
        argument_errors(calls, schemas), KEY, "left")
    order = F.when(F.col("turn").isNull(), F.array(F.lit("no call"))).otherwise(F.concat(
        F.coalesce("errors", F.array().cast("array<string>")),
        F.when(F.col("level").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("result_turn") <= F.col("turn"), F.array(F.lit("answered before the call")))
        .otherwise(F.array().cast("array<string>"))))
    whole = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"),
                               "name", "result"))
    return linked.select(*KEY, "name", "turn", "position", "level", F.col("result_turn").isNotNull().alias("answered"),
                         order.alias("errors"), whole.alias("json"))
