"""Activity streams: incremental ingest across runs, restarts, lateness and week edges.

The readings below are made up for the tests; files are written in arrival order.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from claimslake.sources.catalog import TableStore
from claimslake.streaming import activity

SCHEMA = ("Customer_ID string, Activity_Timestamp timestamp, EventProcessedUtcTime timestamp, "
          "Heart_Rate int, Total_Steps int, Calories double")


def ts(*parts):
    return dt.datetime(*parts)


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def reading(cust, at, arrived=None, hr=80, steps=100, cal=5.0):
    return (cust, at, arrived or at + dt.timedelta(seconds=30), hr, steps, cal)


@pytest.fixture()
def landing(tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    return str(folder)


def stream_path(folder):
    return os.path.join(folder, "*")


def test_bronze_and_silver_take_each_file_once(spark, landing, tmp_path):
    store = TableStore(spark, "stream_once", str(tmp_path / "lake"))
    checkpoints = str(tmp_path / "ck")
    first = [reading("CUST_1", ts(2024, 1, 1, 8)), reading("CUST_1", ts(2024, 1, 1, 8))]
    second = [reading(None, ts(2024, 1, 2, 9), hr=None, steps=-1, cal=-2.0),
              reading("CUST_2", ts(2024, 1, 2, 9), hr=0)]
    write_file(spark, landing, "part-1", first)
    activity.ingest_bronze(spark, stream_path(landing), store, checkpoints, max_files_per_trigger=1)
    counts = activity.ingest_silver(spark, store, checkpoints)
    assert store.table(activity.SILVER_TABLE).count() == 2
    assert counts["valid_customer__passed"] == 2
    write_file(spark, landing, "part-2", second)
    for _ in range(2):  # the second run finds nothing new
        activity.ingest_bronze(spark, stream_path(landing), store, checkpoints, max_files_per_trigger=1)
        counts = activity.ingest_silver(spark, store, checkpoints)
    silver = store.table(activity.SILVER_TABLE)
    assert silver.columns == ["customer_id", "activity_timestamp", "eventprocessedutctime",
                              "heart_rate", "total_steps", "calories"]
    assert Counter(tuple(r) for r in silver.collect()) == Counter(first + second)
    assert Counter(tuple(r) for r in store.table(activity.BRONZE_TABLE).collect()) == Counter(first + second)
    spark.sql(f"DROP TABLE {store.qualified(activity.SILVER_TABLE)}")  # as in a later session
    assert activity.ingest_silver(spark, store, checkpoints) == counts
    props = {r.key: r.value for r in spark.sql(
        f"SHOW TBLPROPERTIES {store.qualified(activity.SILVER_TABLE)}").collect()}
    assert (int(props["expectation.valid_heart_rate.passed"]), int(props["expectation.valid_heart_rate.failed"]),
            int(props["expectation.valid_heart_rate.unknown"])) == (2, 1, 1)
    assert store.layer_of(activity.BRONZE_TABLE) == "bronze"
    assert store.layer_of(activity.SILVER_TABLE) == "silver"


def test_schema_is_stored_and_reused(spark, landing, tmp_path):
    write_file(spark, landing, "part-1", [reading("CUST_1", ts(2024, 1, 1, 8))])
    schema_dir = str(tmp_path / "schema")
    first = activity.stored_schema(spark, stream_path(landing), schema_dir)
    other = spark.createDataFrame([(1,)], "x int")
    other.write.parquet(os.path.join(landing, "part-odd"))
    assert activity.stored_schema(spark, stream_path(landing), schema_dir) == first


def test_weekly_rollup_splits_sunday_from_monday(spark):
    rows = [reading("CUST_1", ts(2024, 1, 7, 23, 59)), reading("CUST_1", ts(2024, 1, 8, 0, 0)),
            reading("CUST_1", ts(2024, 1, 14, 12, 0), steps=5)]
    df = activity.clean_activity(spark.createDataFrame(rows, SCHEMA))
    weekly = activity.weekly_rollup(df, keep_period=True).orderBy("week_start_date").collect()
    assert [(r.week_start_date, r.total_steps) for r in weekly] == [("2024-01-01", 100), ("2024-01-08", 105)]
    daily = activity.daily_rollup(df)
    assert daily.columns == ["customer_id", "avg_heart_rate", "total_steps", "total_calories_burned"]
    assert daily.count() == 3


def test_watermarked_rollup_counts_slightly_late_readings_and_survives_restart(spark, landing, tmp_path):
    store = TableStore(spark, "stream_wm", str(tmp_path / "lake"))
    checkpoints = str(tmp_path / "ck")
    on_time = [reading("CUST_1", ts(2024, 1, 1, 10)), reading("CUST_1", ts(2024, 1, 2, 10))]
    # Five minutes behind the newest reading so far: must be counted.
    slightly_late = [reading("CUST_1", ts(2024, 1, 2, 9, 55), arrived=ts(2024, 1, 2, 10, 1), steps=7)]
    next_day = [reading("CUST_2", ts(2024, 1, 3, 10))]
    write_file(spark, landing, "part-1", on_time)
    write_file(spark, landing, "part-2", slightly_late)
    out = activity.run_watermarked_rollup(spark, stream_path(landing), store, "daily_wm", checkpoints,
                                          "day")
    rows = {(r.customer_id, r.window_start): r.total_steps for r in out.collect()}
    assert rows == {("CUST_1", ts(2024, 1, 1)): 100, ("CUST_1", ts(2024, 1, 2)): 107}
    write_file(spark, landing, "part-3", next_day)
    again = activity.run_watermarked_rollup(spark, stream_path(landing), store, "daily_wm", checkpoints,
                                            "day")
    before = sorted(map(tuple, again.collect()))
    keys = [(r[0], r[1]) for r in before]
    assert len(keys) == len(set(keys)) == 3
    restarted = activity.run_watermarked_rollup(spark, stream_path(landing), store, "daily_wm", checkpoints,
                                                "day")
    assert sorted(map(tuple, restarted.collect())) == before
    # Finished windows were appended once, and the open one is not among them.
    assert sorted(map(tuple, store.table("daily_wm").collect())) == before[:2]


def test_weekly_watermarked_windows_start_on_monday(spark, landing, tmp_path):
    store = TableStore(spark, "stream_wk", str(tmp_path / "lake"))
    write_file(spark, landing, "part-1", [reading("CUST_1", ts(2024, 1, 7, 23, 59)),
                                          reading("CUST_1", ts(2024, 1, 8, 0, 0))])
    out = activity.run_watermarked_rollup(spark, stream_path(landing), store, "weekly_wm",
                                          str(tmp_path / "ck"), "week")
    starts = sorted(r.window_start for r in out.collect())
    assert starts == [ts(2024, 1, 1), ts(2024, 1, 8)]
    assert all(s.weekday() == 0 for s in starts)


def test_a_new_lake_gets_its_own_stream_checkpoint(spark, landing, tmp_path):
    rows = [reading("CUST_1", ts(2024, 1, 1, 8)), reading("CUST_2", ts(2024, 1, 1, 9))]
    write_file(spark, landing, "part-1", rows)
    counts = []
    for lake in ("first", "second"):
        store = TableStore(spark, "same_name", str(tmp_path / lake))
        checkpoints = activity.stream_checkpoint_dir(spark, store, "activity")
        assert activity.stream_checkpoint_dir(spark, store, "activity") == checkpoints
        activity.ingest_bronze(spark, stream_path(landing), store, checkpoints)
        counts.append(store.table(activity.BRONZE_TABLE).count())
        spark.sql(f"DROP TABLE {store.qualified(activity.BRONZE_TABLE)}")
    assert counts == [2, 2]


def test_period_labels_are_utc_in_any_session_time_zone(spark):
    rows = [reading("CUST_1", ts(2024, 1, 7, 23, 30)), reading("CUST_1", ts(2024, 1, 8, 0, 30))]
    df = activity.clean_activity(spark.createDataFrame(rows, SCHEMA))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        daily = sorted(r.date for r in activity.daily_rollup(df, keep_period=True).collect())
        weekly = sorted(r.week_start_date for r in activity.weekly_rollup(df, keep_period=True).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert daily == ["2024-01-07", "2024-01-08"]
    assert weekly == ["2024-01-01", "2024-01-08"]


@pytest.mark.parametrize("seed", [7, 11])
def test_watermark_counts_every_reading_within_the_delay(spark, tmp_path, seed):
    import random

    rng = random.Random(seed)
    base = ts(2024, 1, 1)
    readings = []
    for i in range(120):
        measured = base + dt.timedelta(minutes=7 * i + rng.randint(0, 5))
        delay = rng.choice([dt.timedelta(seconds=30)] * 6 + [dt.timedelta(minutes=8), dt.timedelta(hours=3),
                                                             dt.timedelta(days=2)])
        readings.append((rng.choice(["CUST_1", "CUST_2", None]), measured, measured + delay, 80, 1 + i, 1.0))
    readings.sort(key=lambda r: r[2])                       # arrival order
    folder = tmp_path / "incoming"
    folder.mkdir()
    for start in range(0, len(readings), 10):
        write_file(spark, str(folder), f"part-{start:04d}", readings[start:start + 10])
    store = TableStore(spark, f"wm_prop_{seed}", str(tmp_path / "lake"))
    out = activity.run_watermarked_rollup(spark, stream_path(str(folder)), store, "daily", str(tmp_path / "ck"),
                                          "day")
    got = {(r.customer_id, r.window_start): r.total_steps for r in out.collect()}
    assert len(got) == out.count()
    must, seen_max = [], None
    for r in readings:
        if seen_max is None or r[1] >= seen_max - dt.timedelta(minutes=10):
            must.append(r)
        seen_max = r[1] if seen_max is None else max(seen_max, r[1])
    totals, must_totals = {}, {}
    for group, rows in ((totals, readings), (must_totals, must)):
        for cust, measured, _, _, steps, _ in rows:
            key = (cust, dt.datetime(measured.year, measured.month, measured.day))
            group[key] = group.get(key, 0) + steps
    assert set(must_totals) <= set(got) <= set(totals)
    for key, steps in got.items():
        assert must_totals.get(key, 0) <= steps <= totals[key]


def test_rollup_survives_a_fresh_catalog(spark, landing, tmp_path):
    store = TableStore(spark, "fresh_catalog", str(tmp_path / "lake"))
    write_file(spark, landing, "part-1", [reading("CUST_1", ts(2024, 1, 1, 10)), reading("CUST_1", ts(2024, 1, 2, 10))])
    checkpoints = str(tmp_path / "ck")
    first = sorted(map(tuple, activity.run_watermarked_rollup(
        spark, stream_path(landing), store, "daily_fc", checkpoints, "day").collect()))
    # A later session knows nothing of the table; only the files remain.
    spark.sql(f"DROP TABLE {store.qualified('daily_fc')}")
    again = activity.run_watermarked_rollup(spark, stream_path(landing), store, "daily_fc", checkpoints, "day")
    assert sorted(map(tuple, again.collect())) == first and len(first) == 2
