"""Column expressions for one access-log line, built only from Spark built-ins.

Each function takes its inputs as SQL expressions (usually column names) and
returns a ``Column``; the ``*_sql`` forms return expression text for nesting.
The work stays inside the JVM; nothing here calls Python per row.
"""

from beaconflow.functions.address import ip_octets_to_number, ip_octets_to_number_sql
from beaconflow.functions.codec import (
    deobfuscate,
    deobfuscate_sql,
    has_bad_escape,
    url_decode,
    url_decode_sql,
)
from beaconflow.functions.payload import (
    dedupe_map_keys,
    dedupe_map_keys_sql,
    parse_json_object,
    parse_json_object_sql,
    resolve_field,
    resolve_field_sql,
    time_parts,
    time_parts_sql,
    with_json_object,
)
from beaconflow.functions.request import (
    param_value,
    param_value_sql,
    params_valid,
    params_valid_sql,
    request_joined,
    request_joined_sql,
    request_split,
    request_split_sql,
    strip_query,
    strip_query_sql,
)
from beaconflow.functions.sqltext import col, lit

__all__ = [
    "col", "dedupe_map_keys", "dedupe_map_keys_sql", "deobfuscate", "deobfuscate_sql",
    "has_bad_escape", "ip_octets_to_number", "ip_octets_to_number_sql", "lit", "param_value",
    "param_value_sql", "params_valid", "params_valid_sql", "parse_json_object",
    "parse_json_object_sql", "request_joined", "request_joined_sql", "request_split",
    "request_split_sql", "resolve_field", "resolve_field_sql", "strip_query", "strip_query_sql",
    "time_parts", "time_parts_sql", "url_decode", "url_decode_sql", "with_json_object",
]
