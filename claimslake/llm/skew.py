"""Joins that one very frequent key does not slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys joined by broadcast: at most this many, and only those with this many rows or more.
FREQUENT_KEYS, FREQUENT_ROWS = 1000, 1000


def join_to_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` to ``groups``, which has one row per ``key`` and its number of
    rows in the column ``count`` (left out of the result).

    The most frequent keys, a bounded number, are joined by broadcast where their rows lie; all
    others are shuffled. Both tables are read twice.
    """
    frequent = (groups.filter(F.col(count) >= FREQUENT_ROWS).orderBy(F.desc(count), key)
                .limit(FREQUENT_KEYS).drop(count))
    in_place = rows.join(F.broadcast(frequent), key)
    others = rows.join(F.broadcast(frequent.select(key)), key, "left_anti")
    return in_place.unionByName(others.join(groups.drop(count), key))
