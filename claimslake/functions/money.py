"""Money columns: amounts are ``decimal(18,2)``; totals are ``decimal(38,2)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"


def to_money(col: Column | str) -> Column:
    """Read text as a 2-place decimal; text that is not a number becomes NULL."""
    return (F.col(col) if isinstance(col, str) else col).try_cast(MONEY)


def total_money(col: Column | str) -> Column:
    """Exact decimal sum of a money column, widened to ``decimal(38,2)``."""
    return F.sum(col).cast(TOTAL)
