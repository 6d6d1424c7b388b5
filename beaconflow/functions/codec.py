"""Payload codecs: URL decoding and the fixed character substitution."""

from __future__ import annotations

from pyspark.sql import Column

from beaconflow.functions.sqltext import col, lit

# The obfuscation swaps three groups of printable ASCII characters, position by
# position, and leaves every other character (non-ASCII included) unchanged:
#   '"' <-> '_'
#   '/0123456789:;<=>' <-> 'ABCDEFGHIJKLMNOP'
#   'abcdefghijklm' <-> 'nopqrstuvwxyz'
# The mapping is its own inverse, so the same expression encodes and decodes.
SWAP_GROUPS = (
    ('"', "_"),
    ("/0123456789:;<=>", "ABCDEFGHIJKLMNOP"),
    ("abcdefghijklm", "nopqrstuvwxyz"),
)
SUBSTITUTION_FROM = "".join(a + b for a, b in SWAP_GROUPS)
SUBSTITUTION_TO = "".join(b + a for a, b in SWAP_GROUPS)

# A '%' that is not followed by two hexadecimal digits is a bad escape.
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def has_bad_escape_sql(text: str) -> str:
    """True when ``text`` holds a '%' not followed by two hex digits."""
    return f"({text} RLIKE {lit(BAD_ESCAPE)})"


def has_bad_escape(text: str) -> Column:
    return col(has_bad_escape_sql(text))


def url_decode_sql(text: str) -> str:
    """URL-decode as UTF-8: '+' is a space, '%XX' a byte; null on a bad escape.

    Invalid UTF-8 byte sequences decode to U+FFFD.
    """
    return f"CASE WHEN NOT {has_bad_escape_sql(text)} THEN try_url_decode({text}) END"


def url_decode(text: str) -> Column:
    return col(url_decode_sql(text))


def deobfuscate_sql(text: str) -> str:
    """Undo (or apply) the character substitution with one ``translate``."""
    return f"translate({text}, {lit(SUBSTITUTION_FROM)}, {lit(SUBSTITUTION_TO)})"


def deobfuscate(text: str) -> Column:
    return col(deobfuscate_sql(text))
