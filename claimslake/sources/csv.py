"""CSV exports as they land from the archives.

Plain exports (claims, payments, reimbursements, rejections, plans, policies) have one
record per line and can be split across tasks. Exports with free-text names (customers,
agents, providers, subscribers) may hold line breaks inside quoted fields and need
``multiLine``, which reads each file in one task; deliver such tables as many files.

Phone columns are always read as text so leading zeros survive; pass ``schema`` to skip
inference (inference costs an extra pass over the data).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_COLUMNS = ("Phone",)


def _read(spark: SparkSession, path: str | Sequence[str], multiline: bool, schema,
          text_columns: Sequence[str], infer: bool = True) -> DataFrame:
    reader = spark.read.option("header", True).option("multiLine", multiline) \
        .option("escape", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    if not infer:
        return reader.csv(path)
    inferred = reader.option("inferSchema", True).csv(path)
    pinned = [c for c in text_columns if c in inferred.columns]
    if not pinned:
        return inferred
    # Re-read with the inferred types but text for the pinned columns.
    fields = ", ".join(
        f"`{f.name}` {'string' if f.name in pinned else f.dataType.simpleString()}"
        for f in inferred.schema.fields)
    return reader.schema(fields).csv(path)


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema=None,
             text_columns: Sequence[str] = TEXT_COLUMNS, infer: bool = True) -> DataFrame:
    """A CSV export with a header row and one record per line. ``infer=False`` keeps
    every column as text."""
    return _read(spark, path, False, schema, text_columns, infer)


def scan_csv_multiline(spark: SparkSession, path: str | Sequence[str], schema=None,
                       text_columns: Sequence[str] = TEXT_COLUMNS, infer: bool = True) -> DataFrame:
    """A CSV export whose quoted fields may contain line breaks."""
    return _read(spark, path, True, schema, text_columns, infer)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the file each row came from (``source_file``), for lineage in bronze."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
