"""Profiling of the delivered (bronze) tables.

Every profile is one lazy plan: per-table passes are combined with ``unionByName`` and
per-column checks with ``stack``/``unpivot``, so a profile over ten tables is one job,
and nothing is collected to the driver. Column names keep their delivered spelling.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, FloatType, StringType

from claimslake.functions.text import (
    INVALID_EMAIL,
    MISSING_TOKENS,
    email_domain,
    is_missing_token,
    is_missing_word,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and whether they agree."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(groups.agg(
            F.sum("copies").alias("total_count"), F.count(F.lit(1)).alias("distinct_count"))
            .select(F.lit(name).alias("table_name"),
                    F.coalesce(F.col("total_count"), F.lit(0)).cast("bigint").alias("total_count"),
                    F.col("distinct_count").cast("bigint")))
    out = _union(parts)
    return out.withColumn("is_unique", F.col("total_count") == F.col("distinct_count"))


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once, with their number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def profile_missing_counts(tables: Mapping[str, DataFrame],
                           extra_tokens: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per table and column: cells that are NULL or equal one of the missing tokens
    exactly (``''``, ``na``, ``n/a``, ``N/A``, ``NA``, ``?``; plus per-table extras).
    Non-text cells count only when NULL."""
    extra_tokens = extra_tokens or {}
    parts = []
    for name, df in tables.items():
        tokens = MISSING_TOKENS + tuple(extra_tokens.get(name, ()))
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        counters = []
        for i, column in enumerate(df.columns):
            c = F.col(f"`{column}`")
            check = is_missing_token(c, tokens) if isinstance(types[column], StringType) else c.isNull()
            counters.append(F.count_if(check).alias(f"c{i}"))
        totals = df.agg(*counters)
        stacked = ", ".join(f"'{col}', c{i}" for i, col in enumerate(df.columns))
        parts.append(totals.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stacked}) AS (column_name, missing_count)"))
    return _union(parts).select("table_name", "column_name",
                                F.col("missing_count").cast("bigint"))


def as_text(df: DataFrame, column: str):
    """A column's values as text: dates ``yyyy-MM-dd``, decimals with their scale, doubles
    with at least one decimal place, integers plainly; NULL stays NULL."""
    dtype = df.schema[column].dataType
    c = F.col(f"`{column}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        text = c.cast("string")
        return F.when(text.rlike(r"^-?\d+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DecimalType):
        return c.cast("string")
    return c.cast("string")


def profile_unique_values(columns: Mapping[str, tuple[DataFrame, list[str] | None]]) -> DataFrame:
    """Distinct values (as text, NULL included) of the chosen columns of each table.

    ``columns`` maps a table name to ``(df, column names)``; ``None`` means every column.
    """
    parts = []
    for name, (df, cols) in columns.items():
        chosen = cols if cols is not None else df.columns
        texts = df.select(*[as_text(df, c).alias(c) for c in chosen])
        long = texts.unpivot([], chosen, "column_name", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "value"))
    return _union(parts).distinct()


def profile_email_domains(emails: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Distinct email domains per table, ``Invalid Email`` marking unusable addresses."""
    parts = [df.select(F.lit(name).alias("table_name"), email_domain(F.col(col)).alias("domain"))
             for name, (df, col) in emails.items()]
    return _union(parts).distinct()


def profile_invalid_emails(emails: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every address (NULL included) without a domain, repeats kept."""
    parts = [df.where(email_domain(F.col(col)) == INVALID_EMAIL)
             .select(F.lit(name).alias("table_name"), F.col(col).alias("email"))
             for name, (df, col) in emails.items()]
    return _union(parts)


def profile_invalid_dates(checks: Mapping[str, tuple[DataFrame, list[str]]],
                          strict: bool = False) -> DataFrame:
    """One row per input row and checked date column whose date is NULL:
    ``table_name``, ``record_id`` (the row's first column), ``column_name``.

    With ``strict=True`` a date delivered as text also counts as missing when it is not
    a ``yyyy-MM-dd`` date (typed date columns are unaffected)."""
    parts = []
    for name, (df, cols) in checks.items():
        record = F.col(f"`{df.columns[0]}`").cast("string")
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        for col in cols:
            value = F.col(f"`{col}`")
            missing = value.isNull()
            if strict and isinstance(types[col], StringType):
                missing = missing | F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNull()
            parts.append(df.where(missing).select(
                F.lit(name).alias("table_name"), record.alias("record_id"),
                F.lit(col).alias("column_name")))
    return _union(parts)


def profile_missing_rows(tables: Mapping[str, DataFrame], include_nulls: bool = False) -> DataFrame:
    """Rows holding a cell written as a missing-value word (``null``, ``n/a``, ``na``,
    ``?`` after trimming white space and lowercasing). Real NULLs do not count unless
    ``include_nulls``, which also reports rows with a NULL cell in any column."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        checks = [F.coalesce(is_missing_word(F.col(f"`{c}`")), F.lit(False)) for c in text_cols]
        if include_nulls:
            checks += [F.col(f"`{c}`").isNull() for c in df.columns]
        if not checks:
            continue
        hit = reduce(lambda a, b: a | b, checks)
        parts.append(df.where(hit).select(
            F.lit(name).alias("table_name"),
            F.col(f"`{df.columns[0]}`").cast("string").alias("record_id")))
    return _union(parts)


def profile_bad_lengths(df: DataFrame, column: str = "Phone", length: int = 10) -> DataFrame:
    """Rows whose ``column`` is not ``length`` characters long; NULL is not returned."""
    return df.where(F.length(F.col(column)) != length)


def profile_negatives(amounts: Mapping[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows with a negative amount: ``table_name``, ``claim_number``, ``amount``.

    ``amounts`` maps a table name to ``(df, claim number column, amount column)``."""
    parts = [df.where(F.col(amount) < 0).select(
        F.lit(name).alias("table_name"), F.col(key).alias("claim_number"),
        F.col(amount).cast("decimal(18,2)").alias("amount"))
        for name, (df, key, amount) in amounts.items()]
    return _union(parts)


def profile_length_histogram(df: DataFrame, column: str = "Phone") -> DataFrame:
    """Rows per character length of ``column`` (NULL a group), ascending."""
    return df.groupBy(F.length(F.col(column)).cast("int").alias("phone_length")) \
        .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("phone_length").asc_nulls_first())
