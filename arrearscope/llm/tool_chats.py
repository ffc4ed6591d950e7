"""Formats conversations with tool calls as canonical JSON lines.

Calls and results come as separate tables and are linked by identifier. An
argument may refer to the result of another call; calls are then ordered so
that each comes after those it needs. Arguments are checked against the
tool's JSON Schema. Every message, call and result becomes one line with
sorted keys and no white space, so equal content gives equal text.

Lines stay rows that sort columns put in order: however long one conversation
is, nothing gathers it in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrearscope.llm.shared import stored

#: An argument ``{"$result": "<call id>"}`` stands for another call's result.
REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'
#: Keywords of JSON Schema that are checked, and those that never make a value invalid.
CHECKED = [
    "type", "enum", "const", "properties", "required", "additionalProperties", "items", "minimum", "maximum", "exclusiveMinimum",
    "exclusiveMaximum", "minLength", "maxLength", "minItems", "maxItems", "minProperties", "maxProperties",
]
REMARKS = ["$schema", "$id", "$comment", "$defs", "definitions", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"]
NOT_FULLY = "not fully checked"
FIELDS = "map<string, variant>"
CALL = ["conv_id", "call_id"]


def with_firsts(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """All rows, and whether each is the ``first`` of its identifier.

    Only the least row of an identifier is, so that links never multiply; rows
    without an identifier never are.
    """
    numbered = stored(rows.select(*CALL, *columns).withColumn("row", F.monotonically_increasing_id()), name)
    least = numbered.dropna(subset=CALL).groupBy(*CALL).agg(F.min(F.struct(*columns, "row")).alias("least"))
    firsts = least.select(F.col("least.row").alias("row"), F.lit(True).alias("first"))
    return stored(numbered.join(firsts, "row", "left").withColumn("first", F.coalesce("first", F.lit(False))).drop("row"), name)


def read(value: Column, kind: str) -> Column:
    return F.try_variant_get(value, "$", kind)


def is_number(value: Column) -> Column:
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def rules_of(schema: Column) -> Column:
    """The keywords of a schema by name; ``true`` has none, and anything else that is no object an unknown one."""
    none, unknown = F.create_map().cast(FIELDS), F.create_map(F.lit("unreadable"), schema)
    return F.coalesce(read(schema, FIELDS), F.when(F.to_json(schema) == "true", none).otherwise(unknown))


def fits(value: Column, rules: Column) -> Column:
    """Whether a JSON value keeps the rules of its schema, those for its parts aside."""
    kind, fields, number = F.schema_of_variant(value), read(value, FIELDS), F.when(is_number(value), read(value, "double"))
    actual = (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").when((kind == "BIGINT") | (number == F.floor(number)), "integer").otherwise("number")
    )

    def rule(keyword: str) -> Column:
        return F.try_element_at(rules, F.lit(keyword))

    def same(other: Column) -> Column:
        alike = (F.schema_of_variant(other) != kind) & is_number(other) & (read(other, "double") == number)
        return (F.to_json(other) == F.to_json(value)) | F.coalesce(alike, F.lit(False))

    def limit(keyword: str) -> Column:
        return F.when(is_number(rule(keyword)), read(rule(keyword), "double"))

    types = F.coalesce(read(rule("type"), "array<string>"), F.array(read(rule("type"), "string")))
    listed = F.coalesce(F.map_keys(read(rule("properties"), FIELDS)), F.array().cast("array<string>"))
    closed = (F.to_json(rule("additionalProperties")) == "false") & ~F.map_contains_key(rules, "patternProperties")
    sizes = {
        "Length": F.when(kind == "STRING", F.length(read(value, "string"))),
        "Items": F.when(actual == "array", F.size(read(value, "array<variant>"))),
        "Properties": F.when(actual == "object", F.size(F.map_keys(fields))),
    }
    kept = [
        rule("type").isNull() | F.exists(types, lambda name: (name == actual) | ((name == "number") & (actual == "integer"))),
        F.exists(read(rule("enum"), "array<variant>"), same),
        rule("const").isNull() | same(rule("const")),
        F.forall(read(rule("required"), "array<string>"), lambda key: F.map_contains_key(fields, key)),
        ~closed | F.forall(F.map_keys(fields), lambda key: F.array_contains(listed, key)),
        number >= limit("minimum"), number <= limit("maximum"), number > limit("exclusiveMinimum"), number < limit("exclusiveMaximum"),
        *[size >= limit(f"min{name}") for name, size in sizes.items()], *[size <= limit(f"max{name}") for name, size in sizes.items()],
    ]
    # A rule that is not there, or is for another type of value, gives null.
    return F.forall(F.array(*kept), lambda one: F.coalesce(one, F.lit(True)))


def parts(value: Column, rules: Column) -> Column:
    """The members of an object or array that have a schema, with its rules; references to results fit any."""
    known = read(F.try_element_at(rules, F.lit("properties")), FIELDS)
    other = F.when(~F.map_contains_key(rules, "patternProperties"), F.try_element_at(rules, F.lit("additionalProperties")))
    each = F.when(~F.map_contains_key(rules, "prefixItems"), F.try_element_at(rules, F.lit("items")))

    def part(member: Column, schema: Column) -> Column:
        return F.struct(member.alias("value"), schema.alias("schema"))

    members = F.transform(F.map_entries(read(value, FIELDS)), lambda entry: part(entry.value, F.coalesce(F.try_element_at(known, entry.key), other)))
    items = F.transform(read(value, "array<variant>"), lambda item: part(item, each))
    ruled = F.filter(F.coalesce(members, items, F.array()), lambda one: one.schema.isNotNull() & ~F.coalesce(F.map_contains_key(read(one.value, FIELDS), "$result"), F.lit(False)))
    return F.transform(ruled, lambda one: F.struct(one.value.alias("value"), rules_of(one.schema).alias("rules")))


def verdict(value: Column, rules: Column, depth: Column) -> Column:
    """Whether a value ``fits`` its schema at all depths, and whether all rules met are ``known``."""

    def known(rule: Column) -> Column:
        old_style = rule.key.startswith("exclusive") & ~is_number(rule.value)
        return rule.key.isin(CHECKED + REMARKS) & ~old_style

    def deeper(state: Column, _: Column) -> Column:
        return F.struct(
            F.flatten(F.transform(state.nodes, lambda node: parts(node.value, node.rules))).alias("nodes"),
            (state.fits & F.forall(state.nodes, lambda node: fits(node.value, node.rules))).alias("fits"),
            (state.known & F.forall(state.nodes, lambda node: F.forall(F.map_entries(node.rules), known))).alias("known"),
        )

    start = F.struct(F.array(F.struct(value.alias("value"), rules.alias("rules"))).alias("nodes"), F.lit(True).alias("fits"), F.lit(True).alias("known"))
    return F.aggregate(F.sequence(F.lit(1), depth), start, deeper)


def call_levels(calls: DataFrame) -> DataFrame:
    """The ``level`` of each call within its turn: one more than the highest it needs there, else 0.

    Turns order most calls already, since a call can only use what came before
    it. The few rounds here follow chains inside one turn: each takes off the
    calls whose needs are all placed. Calls that need themselves, a missing
    call or one of a later turn get no level, nor do those of the same turn
    that need them.
    """
    needed = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))))
    turns = calls.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn"), F.lit(True).alias("there"))
    needs = calls.select(*CALL, "turn", needed.alias("needed")).join(turns, ["conv_id", "needed"], "left")
    waiting = stored(needs.where(~F.coalesce(F.col("there") & (F.col("needed_turn") < F.col("turn")), F.lit(False))), "needs")
    free = calls.join(waiting.select(*CALL).distinct(), CALL, "left_anti").select(*CALL, "turn", F.lit(0).alias("level"))
    placed = newest = stored(free, "levels")
    while not waiting.isEmpty() and not newest.isEmpty():
        met = newest.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("met_turn"), F.col("level").alias("below"))
        left = waiting.join(met, ["conv_id", "needed"], "left").withColumn("met", F.coalesce(F.col("met_turn") == F.col("turn"), F.lit(False)))
        left = stored(left.select(*CALL, "turn", "needed", "met", "below"), "needs")
        waiting = left.where(~F.col("met")).select(*CALL, "turn", "needed")
        ready = left.groupBy(*CALL, "turn").agg(F.bool_and("met").alias("met"), F.max("below").alias("below"))
        newest = stored(ready.where("met").select(*CALL, "turn", (F.col("below") + 1).alias("level")), "levels")
        placed = placed.unionByName(newest)
    return placed.select(*CALL, "level")


def checked_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Adds the parsed arguments (``value``) and a ``problem`` where the tool is unknown or they do not, or may not, fit its schema."""
    catalogue = tools.groupBy("name").agg(F.min("schema").alias("schema")).where(F.col("schema").isNotNull())
    # Each step into a schema passes an opening brace, or ends at a plain true or false.
    depth = F.length("schema") - F.length(F.translate("schema", "{", "")) + 1
    catalogue = catalogue.select("name", rules_of(F.try_parse_json("schema")).alias("rules"), depth.alias("depth"))
    known = calls.join(catalogue, "name", "left").withColumn("value", F.try_parse_json("arguments"))
    known = known.withColumn("verdict", F.when(read(F.col("value"), FIELDS).isNotNull(), verdict(F.col("value"), F.col("rules"), F.col("depth"))))
    problem = (
        F.when(F.col("depth").isNull(), "unknown tool").when(~F.coalesce("verdict.fits", F.lit(False)), "invalid arguments")
        .when(~F.col("verdict.known"), NOT_FULLY)
    )
    return known.select(*CALL, "turn", "name", "arguments", "value", problem.alias("problem"))


def chat_lines(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One JSON line for each message, tool call and result.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``calls``
    has ``conv_id``, ``call_id``, ``turn``, ``name`` and ``arguments``;
    ``results`` has ``conv_id``, ``call_id`` and ``content``; ``tools`` has
    ``name`` and ``schema``. Other columns are ignored.

    Returns ``conv_id``, ``turn``, ``level``, ``part`` (0 message, 1 call, 2
    result), ``call_id``, ``line`` and ``problem``. Sorted by the first five, a
    conversation reads in order: each call after those it needs, each result
    after its call. ``problem`` names what is wrong: ``unknown tool``,
    ``invalid arguments``, ``not fully checked`` (nothing else is wrong, but the
    schema has rules besides those in ``CHECKED``), ``unordered`` (needs itself, a missing or a later
    call), ``unanswered`` or, for a result, ``no call``. Such lines have no level
    or turn where none can be told. Every row has its line: of calls or results
    that share an identifier the least one links, and the others are a
    ``repeated id`` without a level. Rows without an identifier link to nothing,
    so that such calls are unanswered and such results have no call. Null fields
    are left out of the lines.
    """
    all_calls = with_firsts(calls, "calls", "turn", "name", "arguments")
    all_results = with_firsts(results, "results", "content").withColumn("answered", F.lit(True))
    calls, answers = all_calls.where("first").drop("first"), all_results.where("first").drop("first")
    linked = checked_calls(calls, tools).join(call_levels(calls), CALL, "left").join(answers, CALL, "full")
    linked = linked.withColumn("called", F.col("turn").isNotNull() | F.col("name").isNotNull() | F.col("arguments").isNotNull())
    # The others stay apart from the links; a repeated result only takes its call's turn.
    more_calls = checked_calls(all_calls.where("not first"), tools).withColumn("called", F.lit(True))
    more_results = all_results.where("not first").drop("first").join(calls.select(*CALL, "turn"), CALL, "left").withColumn("called", F.lit(False))
    others = more_calls.unionByName(more_results, allowMissingColumns=True).withColumn("repeated", F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    linked = stored(linked.withColumn("repeated", F.lit(False)).unionByName(others, allowMissingColumns=True), "linked")

    def line(**fields: Column) -> Column:
        return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]))

    repeated = F.when(F.col("repeated"), "repeated id")
    problem = F.coalesce(repeated, F.when(F.col("problem") != NOT_FULLY, F.col("problem")), F.when(F.col("level").isNull() & F.col("call_id").isNotNull(), "unordered"), F.when(F.col("answered").isNull(), "unanswered"), "problem")
    call = {"id": F.col("call_id"), "name": F.col("name"), "type": F.lit("function")}
    call_line = F.when(F.col("value").isNotNull(), line(arguments=F.col("value"), **call)).otherwise(line(arguments=F.col("arguments"), **call))
    place = ["conv_id", "turn"]
    said = messages.select(
        *place, F.lit(0).alias("level"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        line(content=F.col("text"), role=F.col("role")).alias("line"), F.lit(None).cast("string").alias("problem"),
    )
    asked = linked.where("called").select(*place, "level", F.lit(1).alias("part"), "call_id", call_line.alias("line"), problem.alias("problem"))
    told = linked.where("answered").select(
        *place, "level", F.lit(2).alias("part"), "call_id",
        line(content=F.col("content"), role=F.lit("tool"), tool_call_id=F.col("call_id")).alias("line"),
        F.coalesce(repeated, F.when(~F.col("called"), "no call")).alias("problem"),
    )
    return said.unionByName(asked).unionByName(told)
