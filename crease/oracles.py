"""Reference SQL for DuckDB stating what several jobs return, used to test the Spark
jobs against an independent formulation.

Each statement reads the source tables as views named ``ball_by_ball``,
``ball_by_ball_update`` and ``example_ids``. Statements may embed other statements or
fragments by writing their name in braces (``{dim_players}``), or read it over another
relation than the first feed table (``{fct_deliveries|both_feeds}``).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _read(folder: Path) -> dict[str, str]:
    return {p.stem: "\n".join(line for line in p.read_text().splitlines()
                              if not line.lstrip().startswith("--")).strip()
            for p in sorted(folder.glob("*.sql"))}


def _expand(name: str, texts: dict[str, str], depth: int = 0) -> str:
    if depth > 6:
        raise ValueError(f"SQL nesting too deep at {name}")
    text = texts[name]
    for other in texts:
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, _expand(other, texts, depth + 1))
        # {name|relation}: the statement with the first feed table read from ``relation``.
        for relation in set(re.findall(r"\{" + re.escape(other) + r"\|([a-z_]+)\}", text)):
            inner = re.sub(r"\bball_by_ball\b", relation, _expand(other, texts, depth + 1))
            text = text.replace("{" + other + "|" + relation + "}", inner)
    return text


def oracle_sql() -> dict[str, str]:
    """Query name -> SQL. Files under ``fragments`` are pieces embedded by queries."""
    queries = _read(SQL_DIR)
    texts = {**_read(SQL_DIR / "fragments"), **queries}
    return {name: _expand(name, texts) for name in queries}


ORACLE_SQL = oracle_sql()
