"""What queries return, stated in DuckDB's SQL over the same tables, to check them against.

Each statement is a file of its own in ``sql``. What several of them start with is in ``sql/parts``;
a statement names such a part in braces.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).with_name("sql")


def expected_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(path.stem for path in FOLDER.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The statement of query ``name``."""
    return _filled(FOLDER / f"{name}.sql")


def _filled(path: Path) -> str:
    return re.sub(r"\{([a-z]+_log)\}", lambda part: _filled(FOLDER / "parts" / f"{part[1]}.sql"), path.read_text())
