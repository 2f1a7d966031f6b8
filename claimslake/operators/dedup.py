"""Exact-row deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (NULLs compare equal).

    Planned as a hash aggregate on all columns with a map-side partial aggregate, so a
    row repeated millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()
