"""Reference SQL for the jobs, as plain statements over the raw tables.

Each job with a SQL statement of what it returns has a ``<job>.sql`` file in
``sql/``. Shared steps (decoding a topic, masking) are ``.sql`` files too and
are referenced by name as if they were views; :func:`statement` inlines them
as common table expressions, so the result is one standalone statement that
runs in DuckDB over views named after the tables. The tests run these
statements and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared steps, in dependency order.
SHARED = ["purchase_records", "masked_purchases", "visit_purchases", "trade_records", "ticker_records",
          "text_records"]


@cache
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def statement(name: str) -> str:
    """The standalone SQL statement for job ``name``."""
    body = _strip_comments(_read(name)).strip()
    needed: list[str] = []
    pending = [body]
    while pending:
        text = pending.pop()
        for shared in SHARED:
            if shared != name and shared not in needed and _uses(text, shared):
                needed.append(shared)
                pending.append(_read(shared))
    ordered = [s for s in SHARED if s in needed]
    if not ordered:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_strip_comments(_read(s)).strip()}\n)" for s in ordered)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
