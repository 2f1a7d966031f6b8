"""Shared helpers: run a function over whole texts, and find the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake import session

#: Rows turned into Python objects at a time, so that a batch of long texts stays small.
ROWS_AT_ONCE = 256


def python_rows(batches, rows_at_once: int = ROWS_AT_ONCE):
    """Lists of row tuples, a bounded number of rows at a time, from Arrow batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows_at_once):
            part = batch.slice(start, rows_at_once)
            yield list(zip(*(column.to_pylist() for column in part.columns)))


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def map_rows(df: DataFrame, columns: Sequence[str], schema: str,
             prepare: Callable[[], Callable[..., tuple]],
             carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One output row per input row: the ``carry`` columns unchanged, then new ones.

    ``prepare`` runs once per task and returns the function that turns the values of
    ``columns`` into a tuple of new values, whose names and types ``schema`` gives as DDL.
    Other columns are not read.
    """
    def prepare_lists():
        function = prepare()
        return lambda *values: [function(*row) for row in zip(*values)]

    return map_row_lists(df, columns, schema, prepare_lists, carry)


def map_row_lists(df: DataFrame, columns: Sequence[str], schema: str,
                  prepare: Callable[[], Callable[..., list[tuple]]],
                  carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``map_rows`` for a function that takes up to ``ROWS_AT_ONCE`` rows at a time: a list of
    values per column in, a list with a tuple per row out."""
    new = StructType.fromDDL(schema)
    new_arrow = to_arrow_schema(new)
    out = StructType([df.schema[name] for name in carry] + new.fields)
    read = list(dict.fromkeys([*carry, *columns]))

    def run(batches):
        function = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = [part.column(read.index(name)).to_pylist() for name in columns]
                made = record_batch(function(*values), new_arrow)
                kept = [part.column(read.index(name)) for name in carry]
                yield pa.RecordBatch.from_arrays([*kept, *made.columns], [*carry, *new_arrow.names])

    return df.select(*read).mapInArrow(run, out)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the storage that the driver and executors share."""
    return f"{session.checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder so that lost executors cost
    no recomputation and iterative plans stay short."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(session.checkpoint_root(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written as a compressed table under the shared folder and read back.
    Unlike a checkpoint it has a known size, by which joins are planned."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
