"""Reusable DataFrame operators."""

from claimslake.operators.dedup import drop_duplicate_rows
from claimslake.operators.quality import RULES, expectation_report
from claimslake.operators.ranking import check_order, rows_at_max, sort_key, top_n

__all__ = [
    "RULES",
    "check_order",
    "drop_duplicate_rows",
    "expectation_report",
    "rows_at_max",
    "sort_key",
    "top_n",
]
