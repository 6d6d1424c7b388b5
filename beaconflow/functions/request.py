"""Request-line parsing: client IP, query string and its parameters.

Each function takes its inputs as SQL expressions (column names or snippets) and
returns a Column; the ``*_sql`` forms return the expression text for nesting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column

from beaconflow.functions.sqltext import col, lit

# The default collector endpoint; '.' is a regular-expression wildcard on purpose,
# so 'logger.php' also accepts any single character between 'logger' and 'php'.
DEFAULT_ENDPOINT = "logger.php"

# A piece (text between '&'s) with no '=' at all, or one ending with '=': either
# makes the parameter list invalid. An empty piece (from an inner '&&') has no '='.
INVALID_PIECE = r"(?:\A|&)(?:[^&=]*|[^&]*=)(?:&|\z)"


def request_pattern(endpoint: str = DEFAULT_ENDPOINT) -> str:
    """Whole-line pattern: leading dotted IP, then the endpoint, then the query up to ' HTTP'.

    ``\\A`` and ``\\z`` anchor the match to the whole line; ``(?s)`` lets the
    wildcards cross any character.
    """
    return r"(?s)\A(\d+\.\d+\.\d+\.\d+).*?" + endpoint + r"\?(.*?) HTTP.*\z"


def request_joined_sql(line: str, endpoint: str = DEFAULT_ENDPOINT) -> str:
    """The whole line replaced by ``ip + ' ' + query``; unchanged when it does not match."""
    return f"regexp_replace({line}, {lit(request_pattern(endpoint))}, '$1 $2')"


def request_joined(line: str = "line", endpoint: str = DEFAULT_ENDPOINT) -> Column:
    return col(request_joined_sql(line, endpoint))


def request_split_sql(line: str, joined: str) -> tuple[str, str, str]:
    """``(matched, ip, query)`` from the raw line and ``request_joined`` of it.

    A line that does not match comes back unchanged, and a matching line always
    shrinks (it loses at least the endpoint and ' HTTP'), so a change in byte
    length is exactly "matched". The IP is digits and dots only, so the first
    space separates the two parts.
    """
    matched = f"coalesce(octet_length({joined}) != octet_length({line}), false)"
    ip = f"CASE WHEN {matched} THEN substring_index({joined}, ' ', 1) END"
    query = f"CASE WHEN {matched} THEN substr({joined}, instr({joined}, ' ') + 1) END"
    return matched, ip, query


def request_split(line: str = "line", joined: str = "__joined") -> tuple[Column, Column, Column]:
    return tuple(col(s) for s in request_split_sql(line, joined))


def strip_query_sql(query: str) -> str:
    """The query without trailing '&' characters."""
    return f"regexp_replace({query}, {lit(r'&+' + chr(92) + 'z')}, '')"


def strip_query(query: str = "query") -> Column:
    return col(strip_query_sql(query))


def params_valid_sql(stripped: str) -> str:
    """True when the stripped query is non-empty and every '&'-separated piece
    contains '=' and does not end with '='; one regex pass over the text."""
    return f"({stripped} != '' AND NOT ({stripped} RLIKE {lit(INVALID_PIECE)}))"


def params_valid(stripped: str) -> Column:
    return col(params_valid_sql(stripped))


def param_value_sql(stripped: str, name: str) -> str:
    """Value of parameter ``name``: text between the first and second '=' of its last
    piece, null when absent. Names are compared exactly (regex-escaped)."""
    pattern = r"(?:\A|&)" + re.escape(name) + r"=([^&=]*)"
    return f"try_element_at(regexp_extract_all({stripped}, {lit(pattern)}, 1), -1)"


def param_value(stripped: str, name: str) -> Column:
    return col(param_value_sql(stripped, name))
