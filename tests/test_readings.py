"""Streams over single readings, in one run and in several. The readings are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from claimslake.streaming import readings

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("Customer_ID string, Activity_Timestamp timestamp, EventProcessedUtcTime timestamp, Heart_Rate int, "
          "Total_Steps int, Calories double")


def minute(number):
    return START + dt.timedelta(minutes=number)


def deliver(spark, folder, rows, files):
    """Write rows of (customer, measured, arrived, heart rate) as files in arrival order."""
    for place in range(files):
        part = rows[place * len(rows) // files:(place + 1) * len(rows) // files]
        table = [(customer, minute(measured), minute(arrived), rate, 1, None) for customer, measured, arrived, rate in part]
        spark.createDataFrame(table, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def utc_minutes(value):
    return round((value.astimezone(dt.timezone.utc) - START).total_seconds() / 60)


def test_a_reading_sent_twice_counts_once_also_after_a_restart(spark, tmp_path):
    def run(**options):
        found = readings.run_deduplication(spark, str(tmp_path / "in"), str(tmp_path / "out"),
                                           str(tmp_path / "checkpoint"), **options)
        return sorted(((row.customer_id or "", utc_minutes(row.activity_timestamp), utc_minutes(row.eventprocessedutctime),
                        row.heart_rate) for row in found.collect()))

    first = [("a", 0, 1, 60), ("a", 0, 5, 61), ("b", 0, 6, 70), (None, 0, 7, 50), (None, 0, 7, 50)]
    deliver(spark, tmp_path / "in", first, 1)
    expected = [("", 0, 7, 50), ("a", 0, 1, 60), ("b", 0, 6, 70)]
    assert run() == expected
    assert run() == expected
    # Within an hour of the kept row, after it, and a reading measured long ago.
    deliver(spark, tmp_path / "in", [("a", 0, 61, 62), (None, 0, 60, 51), ("a", -9000, 62, 63), ("b", 0, 90, 71)], 1)
    assert run() == sorted([*expected, ("a", -9000, 62, 63), ("b", 0, 90, 71)])


def expected_alerts(rows):
    """Straight from the definition: each row against all that arrived before it."""
    counted = {row for row in rows if row[0] and row[3] and row[3] > 0}
    found = {}
    for customer, measured, arrived, rate in sorted(counted, key=lambda row: (row[2], -row[3])):
        earlier = [row[3] for row in counted if row[0] == customer and row[2] < arrived]
        if len(earlier) >= 20 and 2 * rate * len(earlier) >= 3 * sum(earlier):
            found.setdefault((customer, measured), (arrived, rate, pytest.approx(sum(earlier) / len(earlier))))
    return found


@pytest.mark.parametrize("files", [1, 5])
def test_alerts_do_not_depend_on_where_the_stream_stops(spark, tmp_path, files):
    rng, rows = random.Random(4), []
    for arrived in range(0, 400):
        for _ in range(rng.choice([1, 1, 3])):
            # A few minutes' readings arrive at one instant; some are delivered again.
            rows.append((rng.choice(["a", "a", "b", None]), rng.randrange(arrived + 1), arrived // 3 * 3,
                         rng.choice([60, 61, 62, 70, 80, 135, 140, 0, None])))
    rows += [rows[-1]] * 2
    found = None
    for place in range(files):
        deliver(spark, tmp_path / "in", rows[place * len(rows) // files:(place + 1) * len(rows) // files], 1)
        found = readings.run_heart_rate_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"))
    got = {(row.customer_id, utc_minutes(row.activity_timestamp)):
           (utc_minutes(row.alerted_at), row.heart_rate, row.baseline) for row in found.collect()}
    assert found.count() == len(got) > 10
    assert got == expected_alerts(rows)
