"""Stored tables: switching versions, reading single partitions, and skipping what is unchanged."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from claimslake.sources.catalog import TableStore
from claimslake.sources.tables import RAW_COLUMNS, RawTables
from claimslake.plans.silver import SILVER_TYPES

ROWS = [("a", 1), ("", 2), (None, 3), ("_", 4), ("007", 5), ("a/b=c", 6)]


def test_a_filter_on_a_partition_column_reads_one_folder(spark, tmp_path):
    store = TableStore(spark, "one_folder", str(tmp_path / "lake"))
    saved = store.save(spark.createDataFrame(ROWS, "k string, v int"), "t", "silver", "test", ["k"])
    # Made unreadable for the test: every file outside the folder of "a".
    for file in Path(store.version("t").removeprefix("file:")).rglob("*.parquet"):
        if file.parent.name != "k_partition=a":
            file.write_bytes(b"not a table")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    for table in (saved, store.table("t")):
        assert [tuple(row) for row in table.where("k = 'a'").collect()] == [("a", 1)]
        with pytest.raises(Exception):
            table.where("v = 1").collect()


@pytest.mark.parametrize("value, found", [("''", [2]), ("'_'", [4]), ("'007'", [5]), ("'a/b=c'", [6]), ("NULL", [3])])
def test_partition_values_come_back_as_they_were(spark, tmp_path, value, found):
    store = TableStore(spark, "same_values", str(tmp_path / "lake"))
    store.save(spark.createDataFrame(ROWS, "k string, v int"), "t", "silver", "test", ["k"])
    assert sorted(map(tuple, store.table("t").collect()), key=str) == sorted(ROWS, key=str)
    assert [row.v for row in store.table("t").where(f"k <=> {value}").collect()] == found


@pytest.mark.parametrize("partitions", [[], ["k"]])
def test_a_stop_while_switching_leaves_the_table(spark, tmp_path, monkeypatch, partitions):
    store = TableStore(spark, "stopped_switch", str(tmp_path / "lake"))
    store.save(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "t", "silver", "test", partitions)
    statements = []
    run = type(spark).sql

    def stop_after_first_change(session, statement, *args, **kwargs):
        if statement.split()[0] in ("ALTER", "DROP", "CREATE"):
            if statements:
                raise KeyboardInterrupt
            statements.append(statement)
        return run(session, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stop_after_first_change)
    store.save(spark.createDataFrame([("c", 3)], "k string, v int"), "t", "silver", "test", partitions)
    monkeypatch.undo()
    assert len(statements) == 1 and "SET LOCATION" in statements[0]
    assert [tuple(row) for row in store.table("t").collect()] == [("c", 3)]
    assert [tuple(row) for row in spark.table(store.qualified("t")).select("k", "v").collect()] == [("c", 3)]


def test_a_table_may_change_its_columns(spark, tmp_path):
    store = TableStore(spark, "new_columns", str(tmp_path / "lake"))
    store.save(spark.createDataFrame([("a", 1)], "k string, v int"), "t", "silver", "it's a \\ test", ["k"])
    changed = spark.createDataFrame([(2, "x", "b")], "k_partition int, w string, k string")
    store.save(changed, "t", "gold", "another", ["k"])
    assert store.table("t").columns == changed.columns
    assert [tuple(row) for row in store.table("t").where("k = 'b'").collect()] == [(2, "x", "b")]
    assert store.layer_of("t") == "gold"


def deliver(spark, folder, **rows):
    """Write the ten delivered tables, empty but for ``rows``."""
    for table, names in RAW_COLUMNS.items():
        types = SILVER_TYPES.get(table, {})
        kinds = {**types, **({"paid_amount": "string"} if table == "payments" else {})}
        schema = ", ".join(f"{name} {kinds.get(name.lower(), 'string')}" for name in names)
        spark.createDataFrame(rows.get(table, []), schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_many_folders_are_listed_once_to_read_a_table(spark, tmp_path):
    store = TableStore(spark, "listed_once", str(tmp_path / "lake"))
    rows = [(f"k{number}", number) for number in range(40)]  # Spark lists more than 32 folders in a job
    store.save(spark.createDataFrame(rows, "k string, v int"), "t", "silver", "test", ["k"])
    spark.sparkContext.setJobGroup("listing", "read a stored table")
    try:
        table = store.table("t")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [stage for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert [tasks for stage in stages if (tasks := status.getStageInfo(stage).numTasks) >= 40] == [40]
    assert set(map(tuple, table.collect())) == set(rows)
