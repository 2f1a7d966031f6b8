"""Batch refresh: every layer stored, tagged and partitioned; reruns change nothing."""

from __future__ import annotations

from deliveries import SMALL

from claimslake import jobs
from claimslake.plans.silver import SILVER_PARTITIONS
from claimslake.sources.tables import BATCH_TABLES


def test_silver_tables_are_partitioned_and_carry_rule_counts(spark):
    jobs.silver_refresh(spark, SMALL, "silver_props")
    store = jobs.store_for(spark, SMALL, "silver_props")
    for table, columns in SILVER_PARTITIONS.items():
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {store.qualified(table + '_clean')}").collect()
        names = [r.col_name for r in described]
        assert "# Partition Information" in names
        assert {f"{column}_partition" for column in columns} <= set(names[names.index("# Partition Information"):])
    props = {r.key: r.value for r in spark.sql(
        f"SHOW TBLPROPERTIES {store.qualified('claims_clean')}").collect()}
    total = sum(int(props[f"expectation.valid_claim.{k}"]) for k in ("passed", "failed", "unknown"))
    assert total == store.table("claims_clean").count()


def test_bronze_keeps_every_row_and_phone_text(spark):
    counts = {r.table_name: r.row_count for r in jobs.bronze_batch_load(spark, SMALL, "bronze_only").collect()}
    raw = jobs.RawTables(spark, SMALL)
    assert counts == {f"{t}_raw": raw.table(t).count() for t in BATCH_TABLES}
    store = jobs.store_for(spark, SMALL, "bronze_only")
    assert dict(store.table("agents_raw").dtypes)["Phone"] == "string"


def test_stored_silver_answers_like_the_deliveries(spark):
    from deliveries import rows_of

    from claimslake.plans import insights

    jobs.silver_refresh(spark, SMALL, "dashboards")
    stored = jobs.stored_silver(spark, SMALL, "dashboards")
    fresh = jobs.silver(spark, SMALL)
    got = rows_of(insights.premium_by_agent(stored.agents, stored.customers, stored.policies))
    want = rows_of(insights.premium_by_agent(fresh.agents, fresh.customers, fresh.policies))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_replacing_a_partitioned_table_drops_old_partitions(spark, tmp_path):
    from claimslake.sources.catalog import TableStore

    store = TableStore(spark, "replace_parts", str(tmp_path / "lake"))
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    second = spark.createDataFrame([("a", 3)], "k string, v int")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.save(first, "t", "silver", "test", ["k"])
        rows = [tuple(r) for r in store.save(second, "t", "silver", "test", ["k"]).collect()]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    assert rows == [("a", 3)]


def test_empty_texts_stay_apart_from_nulls_in_partition_columns(spark, tmp_path):
    from claimslake.sources.catalog import TableStore

    store = TableStore(spark, "empty_parts", str(tmp_path / "lake"))
    rows = [("", 1), (None, 2), ("a/b=c", 3), ("007", 4)]
    stored = store.save(spark.createDataFrame(rows, "k string, v int"), "t", "silver", "it's a test", ["k"])
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, store.table("t").collect()), key=str) == sorted(rows, key=str)
    assert store.save(stored.limit(0), "t", "silver", "none", ["k"]).count() == 0
    assert store.table("t").count() == 0


def test_a_write_that_fails_leaves_the_old_rows(spark, tmp_path):
    import pytest
    from pyspark.sql import functions as F

    from claimslake.sources.catalog import TableStore

    store = TableStore(spark, "failed_write", str(tmp_path / "lake"))
    stored = store.save(spark.range(5), "t", "silver", "test")
    with pytest.raises(Exception, match="stopped"):
        store.save(spark.range(9).where(F.when(F.col("id") > 6, F.raise_error(F.lit("stopped"))).isNull()),
                   "t", "silver", "test")
    assert store.table("t").count() == stored.count() == 5
    store.save(store.table("t").where("id > 1"), "t", "silver", "reads itself")
    assert (store.table("t").count(), stored.count()) == (3, 5)


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    from claimslake.sources.catalog import TableStore

    store = TableStore(spark, "counted", str(tmp_path / "lake"))
    rows = spark.createDataFrame([(None, 1), (None, 1), ("", 2), ("a", None)], "k string, v int")
    store.save(rows, "plain", "silver", "test")
    store.save(rows, "folders", "silver", "test", ["k"])
    store.save(rows, "groups", "silver", "test", [], ["k"])
    store.save(rows.where("v > 9"), "none", "silver", "test", ["k"])
    names = ["plain", "folders", "groups", "none"]
    counts = store.row_counts(names)
    assert counts.inputFiles() == []
    assert dict(map(tuple, counts.collect())) == {"plain": 4, "folders": 4, "groups": 4, "none": 0}
    # Another store replaces two of the tables: they are read to count them.
    other = TableStore(spark, "counted", str(tmp_path / "lake"))
    other.save(rows.limit(1), "plain", "silver", "test")
    other.save(rows, "none", "silver", "test", ["k"])
    assert dict(map(tuple, store.row_counts(names).collect())) == {"plain": 1, "folders": 4, "groups": 4, "none": 4}


def test_jobs_side_by_side_do_not_disturb_each_other(spark):
    from concurrent.futures import ThreadPoolExecutor

    names = ["customers_clean", "silver_refresh", "gold_refresh", "batch_refresh", "ingest_archives", "silver_sql"]
    with ThreadPoolExecutor(len(names)) as pool:
        counts = list(pool.map(lambda name: getattr(jobs, name)(spark, SMALL).count(), names))
    assert counts[0] > 0 and counts[1:4] == [10, 3, 23] and counts[5] > 0


def test_archive_refresh_loads_all_exports(spark):
    rows = {r.table_name: r for r in jobs.archive_refresh(spark, SMALL, "zipped").collect()}
    assert len(rows) == 23 and rows["claims_raw"].row_count >= rows["claims_clean"].row_count > 0
    assert dict(jobs.store_for(spark, SMALL, "zipped").table("claims_raw").dtypes)["Amount_Claimed"] == "decimal(18,2)"
    again = {r.table_name: r for r in jobs.archive_refresh(spark, SMALL, "zipped").collect()}
    assert again == rows


def test_a_delivered_column_may_end_like_a_partition_folder(spark, tmp_path):
    from claimslake.sources.catalog import TableStore

    store = TableStore(spark, "named_partition", str(tmp_path / "named"))
    rows = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "", "x")], "id int, disk_partition string, kind string")
    store.save(rows, "parts", "silver", "made up for the test", ["kind"])
    stored = store.table("parts")
    assert stored.columns == rows.columns
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))
