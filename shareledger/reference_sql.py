"""Reference SQL for queries whose result SQL can state exactly.

Each ``.sql`` file beside the operators is an independent formulation of one query,
written for DuckDB over views named like the market tables. The test suite runs both
and compares them as multisets.
"""

from __future__ import annotations

from importlib import resources

#: queries that maintain, incrementally or from a stream, the result of a batch query
SAME_RESULT_AS = {
    "daily_volume_stream": "daily_stock_volume",
}


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file shipped with the operators."""
    folder = resources.files("shareledger.operators") / "sql"
    sql = {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
    sql.update({name: sql[batch] for name, batch in SAME_RESULT_AS.items()})
    return sql
