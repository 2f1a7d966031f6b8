"""Independent SQL formulations of the queries, for cross-checking.

Each ``sql/<query>.sql`` file states, in plain SQL over the delivered tables (views named
after them, delivered column names), what the query of the same name returns. They are
written for DuckDB and are deliberately naive (flat joins, no pre-aggregation), so a
disagreement with the Spark plans points at a rewrite that changed the semantics.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("claimslake.plans").joinpath("sql")
    return {
        entry.name[:-4]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
