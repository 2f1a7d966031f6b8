"""Whole-table column renames and sentinel handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name (``Claim_Number`` becomes ``claim_number``)."""
    return df.toDF(*[name.lower() for name in df.columns])


def underscore_columns(df: DataFrame) -> DataFrame:
    """Replace each space in a column name by an underscore."""
    return df.toDF(*[name.replace(" ", "_") for name in df.columns])


def nullify_sentinels(df: DataFrame, token: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn cells whose text equals ``token`` exactly into NULL.

    Only string columns are touched (comparing numbers or dates with text would fail
    under ANSI mode); no trimming is applied. All columns change in one projection.
    """
    string_columns = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in string_columns]
    if not targets:
        return df
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in targets})
