"""Line parsing stages, each a DataFrame transform that adds columns.

The stages follow the order in which the job checks a line: request shape,
parameters, client address, payload decoding, JSON parsing. ``parse_lines``
runs them all and places a projection fence after the JSON parse, so filters
written later on the parsed columns never re-run the parse (Catalyst would
otherwise copy ``from_json`` into every pushed-down predicate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconflow.functions import (
    col,
    deobfuscate_sql,
    ip_octets_to_number_sql,
    param_value_sql,
    params_valid_sql,
    request_joined_sql,
    request_split_sql,
    strip_query_sql,
    time_parts_sql,
    url_decode_sql,
    with_json_object,
)
from beaconflow.functions.request import DEFAULT_ENDPOINT

POSITION = ["topic", "partition", "offset"]


def fence(df: DataFrame) -> DataFrame:
    """Materialise the current columns once per row before later filters.

    ``inline(array(struct(...)))`` is a generator; Catalyst cannot push a filter
    on its output below it, so expensive expressions above stay single.
    """
    return df.selectExpr("inline(array(struct(*)))")


def _add(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns given as SQL expression text, in one projection."""
    return df.withColumns({name: col(sql) for name, sql in columns.items()})


def with_request(df: DataFrame, endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """Add ``matched``, ``ip`` and ``query`` from the raw ``line``."""
    out = _add(df, {"__joined": request_joined_sql("line", endpoint)})
    matched, ip, query = request_split_sql("line", "__joined")
    return _add(out, {"matched": matched, "ip": ip, "query": query}).drop("__joined")


def with_params(df: DataFrame) -> DataFrame:
    """Add ``bad_param`` and the raw ``appkey``, ``ltype_raw``, ``enc``, ``log`` parameters."""
    out = _add(df, {"__q": strip_query_sql("query")})
    out = _add(out, {"bad_param": f"matched AND NOT coalesce({params_valid_sql('__q')}, false)"})
    q = "CASE WHEN matched AND NOT bad_param THEN __q END"
    return _add(out, {
        "appkey": param_value_sql(q, "appkey"),
        "ltype_raw": param_value_sql(q, "ltype"),
        "enc": param_value_sql(q, "enc"),
        "log": param_value_sql(q, "log"),
    }).drop("__q")


def with_ip_number(df: DataFrame) -> DataFrame:
    """Add ``ip_num`` and ``bad_ip`` for matched lines."""
    ip_num, bad_ip = ip_octets_to_number_sql("ip")
    return _add(df, {"ip_num": ip_num, "bad_ip": f"matched AND coalesce({bad_ip}, true)"})


def with_decoded(df: DataFrame) -> DataFrame:
    """Decode ``log`` (and ``ltype`` for obfuscated lines).

    Plain lines (``enc`` absent or '0') are URL-decoded and keep ``ltype`` as sent.
    Any other ``enc`` URL-decodes both, then undoes the character substitution.
    Adds ``has_log``, ``plain``, ``payload``, ``ltype``, ``bad_encoding`` and ``missing_ltype``.
    """
    out = _add(df, {"has_log": "matched AND NOT bad_param AND log IS NOT NULL",
                    "plain": "enc IS NULL OR enc = '0'"})
    out = _add(out, {"dec_log": f"CASE WHEN has_log THEN {url_decode_sql('log')} END",
                     "dec_ltype": f"CASE WHEN has_log AND NOT plain THEN {url_decode_sql('ltype_raw')} END"})
    out = _add(out, {"bad_encoding": "has_log AND (dec_log IS NULL OR "
                                     "(NOT plain AND ltype_raw IS NOT NULL AND dec_ltype IS NULL))"})
    good = "has_log AND NOT bad_encoding"
    return _add(out, {
        "payload": f"CASE WHEN {good} THEN CASE WHEN plain THEN dec_log ELSE {deobfuscate_sql('dec_log')} END END",
        "ltype": f"CASE WHEN plain THEN ltype_raw WHEN {good} THEN {deobfuscate_sql('dec_ltype')} END",
        "missing_ltype": f"{good} AND NOT plain AND ltype_raw IS NULL",
    }).drop("dec_log", "dec_ltype")


def with_payload(df: DataFrame) -> DataFrame:
    """Parse ``payload`` into the ``top`` string map and take ``itime``.

    Adds ``bad_json``, ``top``, ``itime`` and ``missing_itime``; only lines whose
    decoding succeeded are parsed.
    """
    ready = "payload IS NOT NULL AND NOT missing_ltype"
    out = with_json_object(df, "top", f"CASE WHEN {ready} THEN payload END")
    return _add(out, {"bad_json": f"{ready} AND top IS NULL", "itime": "top['itime']",
                      "missing_itime": f"{ready} AND top IS NOT NULL AND top['itime'] IS NULL"})


def parse_lines(lines: DataFrame, endpoint: str = DEFAULT_ENDPOINT, keep_payload: bool = True) -> DataFrame:
    """All parsing stages of the job over ``lines`` (topic, partition, offset, arrival_ts, line).

    The result keeps every input row and ends in a projection fence, so filters
    written later on parsed columns are never pushed into the parse (Catalyst
    would copy each aliased expression into the predicate, multiplying the
    parse and, over this many stages, the size of the plan itself). The decoded
    ``payload`` text is carried through the fence only when ``keep_payload`` is
    set; the parsed ``top`` map holds what later stages need.
    """
    staged = (lines.transform(with_request, endpoint).transform(with_params)
              .transform(with_ip_number).transform(with_decoded).transform(with_payload))
    staged = staged.drop("query", "log", "ltype_raw", "dec_log", "dec_ltype")
    if not keep_payload:
        staged = staged.drop("payload")
    return fence(staged)


def with_time_parts(df: DataFrame) -> DataFrame:
    """Add ``dt``, ``hour`` and ``mins`` from ``itime``, as text."""
    dt, hour, mins = time_parts_sql("itime")
    return _add(df, {"dt": dt, "hour": hour, "mins": mins})


# The job's checks in order; a line's reason is the first that fails.
REASON_CHECKS = (
    ("no_match", "NOT matched"),
    ("bad_param", "bad_param"),
    ("bad_ip", "bad_ip"),
    ("missing_log", "NOT has_log"),
    ("bad_encoding", "bad_encoding"),
    ("missing_ltype", "missing_ltype"),
    ("bad_json", "bad_json"),
    ("missing_itime", "missing_itime"),
    ("missing_appkey", "appkey IS NULL OR appkey = '-'"),
    ("unknown_appkey", "NOT coalesce(known, false)"),
)


def reason_column() -> F.Column:
    """The first failed check of a parsed, spec-matched line; null when accepted.

    Needs the parse columns and ``known`` (the appkey has enabled fields in the spec).
    """
    return col("CASE " + " ".join(f"WHEN {cond} THEN '{name}'" for name, cond in REASON_CHECKS) + " END")
