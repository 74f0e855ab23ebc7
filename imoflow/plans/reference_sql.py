"""DuckDB reference SQL for the jobs whose result plain SQL can state exactly.

Each ``sql/<job>.sql`` file reads the input tables as views under their own names. They
serve as independent checks of the Spark jobs of the same name. Files starting with ``_`` are
shared building blocks, included by others as ``@name@``.
"""

from __future__ import annotations

import os

SQL_FOLDER = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_FOLDER, name + ".sql"), encoding="utf-8") as f:
        return f.read()


def _expand(sql: str) -> str:
    """Replace ``@other@`` with the query of ``other.sql``, so a report can build on another job."""
    parts = sql.split("@")
    for i in range(1, len(parts), 2):
        parts[i] = "(" + _expand(_read(parts[i])) + ")"
    return "".join(parts)


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    names = sorted(n[:-4] for n in os.listdir(SQL_FOLDER) if n.endswith(".sql") and not n.startswith("_"))
    return {n: _expand(_read(n)) for n in names}
