"""JSON payload helpers: parse to a string map, resolve fields, split device time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from beaconflow.functions.sqltext import col, lit

STRING_MAP = "map<string,string>"
JSON_WHITESPACE = " \t\n\r"


def dedupe_map_keys_sql(m: str) -> str:
    """Keep only the last entry of every repeated key, as a JSON reader that lets
    the last duplicate win would. Maps without repeats pass through untouched."""
    entries = f"map_entries({m})"
    last_only = (f"map_from_entries(filter({entries}, (e, i) -> NOT exists("
                 f"slice({entries}, i + 2, size({entries})), x -> x.key = e.key)))")
    return f"CASE WHEN size(array_distinct(map_keys({m}))) < size({m}) THEN {last_only} ELSE {m} END"


def dedupe_map_keys(m: str) -> Column:
    return col(dedupe_map_keys_sql(m))


def parse_json_object_sql(text: str) -> str:
    """``text`` parsed as one JSON object into ``map<string,string>``; null otherwise.

    Leaves become text: strings as they are; numbers, booleans, arrays and objects
    as JSON text; JSON null as a null value. Unquoted keys are accepted. The parser would
    ignore what follows the object, so it reads an array of the text and an end mark: the mark
    is its second and last element only if the text is one object. A checksum of the text as
    its value keeps texts from bringing a mark of their own. Repeated keys are all kept; pass the
    result through ``dedupe_map_keys`` in a later projection, so the parse runs
    once per row (Catalyst does not share a subexpression that sits only
    inside conditional branches).
    """
    trimmed = f"btrim({text}, {lit(JSON_WHITESPACE)})"
    parsed = (f"from_json(concat('[', {text}, ',{{\"end\":', xxhash64({text}), '}}]'), 'array<{STRING_MAP}>', "
              f"map('allowUnquotedFieldNames', 'true'))")
    single = f"size(p) = 2 AND try_element_at(p[1], 'end') = string(xxhash64({text}))"
    return (f"CASE WHEN startswith({trimmed}, '{{') AND endswith({trimmed}, '}}') "
            f"THEN get(transform(array({parsed}), p -> CASE WHEN {single} THEN p[0] END), 0) END")


def parse_json_object(text: str) -> Column:
    return col(parse_json_object_sql(text))


def with_json_object(df: DataFrame, name: str, text: str) -> DataFrame:
    """Add column ``name``: SQL ``text`` parsed as a JSON object, repeated keys resolved last-wins."""
    raw = f"__{name}_raw"
    return (df.withColumn(raw, col(parse_json_object_sql(text)))
            .withColumn(name, col(dedupe_map_keys_sql(raw))).drop(raw))


def resolve_field_sql(top: str, nested: str, name_sql: str) -> str:
    """Look a field up at top level, then inside the nested ``value`` object.

    JSON null falls through to the next level; an empty string or '-' does not.
    Null when neither level holds a non-null value. ``name_sql`` is SQL text.
    """
    return f"coalesce(try_element_at({top}, {name_sql}), try_element_at({nested}, {name_sql}))"


def resolve_field(top: str, nested: str, name: str) -> Column:
    return col(resolve_field_sql(top, nested, lit(name)))


def time_parts_sql(itime: str) -> tuple[str, str, str]:
    """Device time text split into ``(dt, hour, mins)`` without parsing it.

    Trailing spaces are dropped; dt is the text before the first space (or all of
    it); the second space-separated piece, without trailing ':', gives hour and
    mins. A missing piece is '-'.
    """
    pieces = f"split(rtrim({itime}), ' ', -1)"
    clock = f"split(regexp_replace(get({pieces}, 1), {lit(':+' + chr(92) + 'z')}, ''), ':', -1)"
    return (f"get({pieces}, 0)", f"coalesce(get({clock}, 0), '-')", f"coalesce(get({clock}, 1), '-')")


def time_parts(itime: str = "itime") -> tuple[Column, Column, Column]:
    return tuple(col(s) for s in time_parts_sql(itime))
