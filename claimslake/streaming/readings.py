"""Streams over single readings: redelivered readings removed, and heart-rate alerts.

Readings arrive in the order of ``eventprocessedutctime``. Every micro-batch is handled with
plain table operations against what earlier batches left, and stored exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimslake.functions.columns import lowercase_columns, underscore_columns
from claimslake.streaming.activity import stored_schema
from claimslake.streaming.batches import BatchTable

READING = ("customer_id string, activity_timestamp timestamp, eventprocessedutctime timestamp, "
           "heart_rate int, total_steps int, calories double")
ALERT = ("customer_id string, activity_timestamp timestamp, alerted_at timestamp, heart_rate int, "
         "baseline double")
USUAL = "customer_id string, readings bigint, beats bigint"
ARRIVAL = "eventprocessedutctime"


def _run(spark: SparkSession, source_path: str, checkpoint_dir: str, handle,
         max_files_per_trigger: int | None) -> None:
    """Hand all newly arrived files to ``handle(rows, batch)``."""
    reader = spark.readStream.schema(stored_schema(spark, source_path, os.path.join(checkpoint_dir, "schema")))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = lowercase_columns(underscore_columns(reader.parquet(source_path)))
    (stream.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(checkpoint_dir, "batches"))
     .trigger(availableNow=True).start().awaitTermination())


# ------------------------------------------------------------------ redelivered readings

def first_deliveries(batch: DataFrame, kept: DataFrame, repeat_window: str = "1 hour") -> DataFrame:
    """The rows of a batch that deliver a reading for the first time.

    A reading is a customer (NULL is one) and a time of measurement. Of a reading's rows in the
    batch the first to arrive stays, unless ``kept`` holds one that arrived up to
    ``repeat_window`` before it."""
    order = Window.partitionBy("customer_id", "activity_timestamp").orderBy(ARRIVAL)
    first = (batch.withColumn("place", F.row_number().over(order)).filter("place = 1").drop("place"))
    window = F.expr(f"INTERVAL {repeat_window}")
    earliest = batch.agg(F.min(ARRIVAL)).first()[0]
    # Older readings are forgotten: their files are skipped by the arrival times in them.
    recent = kept.filter(F.col(ARRIVAL) >= F.lit(earliest) - window).select(
        F.col("customer_id").alias("customer"), F.col("activity_timestamp").alias("measured"),
        F.col(ARRIVAL).alias("arrived"))
    again = (F.col("customer_id").eqNullSafe(F.col("customer")) & (F.col("activity_timestamp") == F.col("measured"))
             & F.col("arrived").between(F.col(ARRIVAL) - window, F.col(ARRIVAL)))
    return first.join(recent, again, "left_anti")


def run_deduplication(spark: SparkSession, source_path: str, folder: str, checkpoint_dir: str,
                      repeat_window: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the first deliveries of all new readings to the table in ``folder``; the table."""
    table = BatchTable(spark, folder, READING)

    def handle(rows: DataFrame, batch: int) -> None:
        if not rows.isEmpty():
            table.write(first_deliveries(rows, table.rows(before=batch), repeat_window), batch)

    _run(spark, source_path, checkpoint_dir, handle, max_files_per_trigger)
    return table.rows()


# ------------------------------------------------------------------ heart-rate alerts

def _before(rows: DataFrame, *keys: str, order: str) -> DataFrame:
    """``rows`` with the sums of ``n`` and ``total`` over the rows before each one."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumns({f"{name}_before": F.coalesce(F.sum(name).over(earlier), F.lit(0))
                             for name in ("n", "total")})


def alarming(readings: DataFrame, usual: DataFrame, least_readings: int = 20, percent: int = 150) -> DataFrame:
    """Alerts for readings of at least ``percent`` of the mean of all that arrived before.

    ``usual`` holds the number and the sum of each customer's earlier heart rates. Of several
    alarming rows of one reading the first to arrive counts, then the highest."""
    instants = readings.groupBy("customer_id", ARRIVAL).agg(
        F.count("*").alias("n"), F.sum("heart_rate").alias("total")).withColumn("hour", F.date_trunc("hour", ARRIVAL))
    # Summed by hour first, so that a customer with very many readings is split over tasks.
    hours = instants.groupBy("customer_id", "hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    hours = _before(hours, "customer_id", order="hour").select(
        "customer_id", "hour", F.col("n_before").alias("n_hours"), F.col("total_before").alias("total_hours"))
    known = (_before(instants, "customer_id", "hour", order=ARRIVAL).join(hours, ["customer_id", "hour"])
             .join(usual, "customer_id", "left")
             .select("customer_id", ARRIVAL,
                     (F.col("n_before") + F.col("n_hours") + F.coalesce("readings", F.lit(0))).alias("earlier"),
                     (F.col("total_before") + F.col("total_hours") + F.coalesce("beats", F.lit(0))).alias("sum")))
    high = F.col("heart_rate") * 100 * F.col("earlier") >= F.col("sum") * percent
    first = F.min(F.struct(F.col(ARRIVAL).alias("at"), (-F.col("heart_rate")).alias("below"),
                           (F.col("sum") / F.col("earlier")).alias("baseline")))
    return (readings.join(known, ["customer_id", ARRIVAL]).filter((F.col("earlier") >= least_readings) & high)
            .groupBy("customer_id", "activity_timestamp").agg(first.alias("first"))
            .select("customer_id", "activity_timestamp", F.col("first.at").alias("alerted_at"),
                    (-F.col("first.below")).alias("heart_rate"), F.col("first.baseline").alias("baseline")))


def run_heart_rate_alerts(spark: SparkSession, source_path: str, folder: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every new reading far above the wearer's own mean; all alerts.

    Readings of the latest instant wait for the next batch, as more of that instant may come;
    their alerts are part of the result but not stored yet. Readings without a customer or a
    heart rate play no part, and exact repeats count once."""
    alerts = BatchTable(spark, f"{folder}/alerts", ALERT)
    waiting = BatchTable(spark, f"{folder}/waiting", READING)
    usual = BatchTable(spark, f"{folder}/usual", USUAL)
    columns = [part.split()[0] for part in READING.split(", ")]

    def new_alerts(rows: DataFrame, known: DataFrame, earlier: DataFrame) -> DataFrame:
        return alarming(rows, known).join(earlier, ["customer_id", "activity_timestamp"], "left_anti")

    def handle(rows: DataFrame, batch: int) -> None:
        if rows.isEmpty():
            return
        counted = rows.select(columns).filter("customer_id IS NOT NULL AND heart_rate > 0")
        counted = counted.union(waiting.newest(before=batch)).distinct()
        latest = counted.agg(F.max(ARRIVAL)).first()[0]
        settled, known = counted.filter(F.col(ARRIVAL) < F.lit(latest)), usual.newest(before=batch)
        alerts.write(new_alerts(settled, known, alerts.rows(before=batch)), batch)
        sums = settled.groupBy("customer_id").agg(F.count("*").alias("readings"), F.sum("heart_rate").alias("beats"))
        usual.write(known.union(sums).groupBy("customer_id").agg(
            F.sum("readings").alias("readings"), F.sum("beats").alias("beats")), batch)
        waiting.write(counted.filter(F.col(ARRIVAL) == F.lit(latest)), batch)

    _run(spark, source_path, checkpoint_dir, handle, max_files_per_trigger)
    stored = alerts.rows()
    return stored.unionByName(new_alerts(waiting.newest(), usual.newest(), stored))
