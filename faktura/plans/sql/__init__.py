"""DuckDB SQL stating what some queries return, used as independent checks.

A file may include another one with ``{{name}}``; :func:`load_sql` inlines it
as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load_sql(m.group(1)), body)
