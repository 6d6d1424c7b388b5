"""IPv4 text to number."""

from __future__ import annotations

from pyspark.sql import Column

from beaconflow.functions.sqltext import col, lit


def ip_octets_to_number_sql(ip: str) -> tuple[str, str]:
    """``(ip_num, bad_ip)`` for a dotted 'a.b.c.d' of ASCII digit runs.

    Each run is read as a signed 64-bit integer (leading zeros allowed); an
    overflow makes ``bad_ip`` true and ``ip_num`` null. Otherwise the octets are
    folded with shifts and bitwise OR, in 64-bit arithmetic, with no range check.
    """
    parts = f"split({ip}, {lit(chr(92) + '.')}, -1)"
    octets = [f"try_cast(get({parts}, {i}) AS BIGINT)" for i in range(4)]
    bad = " OR ".join(f"{o} IS NULL" for o in octets)
    number = f"(shiftleft({octets[0]}, 24) | shiftleft({octets[1]}, 16) | shiftleft({octets[2]}, 8) | {octets[3]})"
    return f"CASE WHEN NOT ({bad}) THEN {number} END", f"({bad})"


def ip_octets_to_number(ip: str = "ip") -> tuple[Column, Column]:
    number, bad = ip_octets_to_number_sql(ip)
    return col(number), col(bad)
