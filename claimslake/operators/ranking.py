"""Ranking operators: top-n with a deterministic tie-break, and all-ties maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = ("ASC", "DESC")


def check_order(order: str) -> str:
    """Validate a sort-order parameter (``ASC`` or ``DESC``, any case)."""
    normalized = str(order).strip().upper()
    if normalized not in ORDERS:
        raise ValueError(f"order must be ASC or DESC, got {order!r}")
    return normalized


def sort_key(col: str | Column, order: str) -> Column:
    """Sort expression for ``col`` in the given order, Spark's default NULL placement."""
    c = F.col(col) if isinstance(col, str) else col
    return c.asc() if check_order(order) == "ASC" else c.desc()


def top_n(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in the given order.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own best ``n`` and
    only those reach the final merge, so the cost is one scan and no full sort.
    """
    return df.orderBy(*order_by).limit(n)


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the column's maximum (all ties kept).

    The maximum is a global aggregate (always exactly one row, so broadcasting it is
    bounded) joined back on equality. Both sides share ``df``'s plan, so Spark computes
    it once and reuses the shuffle; there is no global window and no cross join.
    """
    top = df.agg(F.max(value).alias("__max_value"))
    return df.join(F.broadcast(top), F.col(value) == F.col("__max_value")).drop("__max_value")
