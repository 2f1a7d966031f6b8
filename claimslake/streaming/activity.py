"""Wearable-activity stream: incremental ingest and per-customer rollups.

* ``ingest_bronze``   - new Parquet files -> ``customer_stream_raw``: values and names
  as delivered (spaces in names become underscores); the schema found in the first
  files is stored next to the checkpoint and reused, so later files cannot change it.
* ``ingest_silver``   - ``customer_stream_raw`` -> ``customer_stream_clean``: lowercased
  names, every row kept; four quality rules counted over all rows by a stream of its own.
* ``daily_rollup`` / ``weekly_rollup`` - batch rollups per customer and UTC day or
  Monday-start week of ``activity_timestamp``; every row counts however late it came.
* ``watermarked_windows`` / ``run_watermarked_rollup`` - the same rollups maintained
  incrementally, tolerating readings up to a lateness delay and labelled by window start.

Streams run with ``trigger(availableNow=True)``: each run processes what has arrived
and stops. The file sources and sinks record progress in checkpoints, so a run stopped
part way and started again neither loses nor repeats a file.

Window boundaries are computed with ``window()``, which works on the instant itself, so
days and weeks start at 00:00 UTC whatever the session time zone. Weekly windows are
seven days long and offset by four days from the epoch (a Thursday), so they start on
Mondays.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimslake.functions.columns import lowercase_columns, underscore_columns
from claimslake.operators.quality import RULES, rule_counters
from claimslake.session import path_exists
from claimslake.sources.catalog import TableStore

BRONZE_TABLE = "customer_stream_raw"
SILVER_TABLE = "customer_stream_clean"
DAILY_TABLE = "customer_stream_daily_agg_facts"
WEEKLY_TABLE = "customer_stream_weekly_agg_facts"

# Window length, slide and start offset of each rollup period.
PERIODS = {
    "day": ("1 day", "1 day", "0 seconds"),
    "week": ("7 days", "7 days", "4 days"),
}

METRIC_COLUMNS = ("avg_heart_rate", "total_steps", "total_calories_burned")

# Layout of the incremental rollup; a new layout starts new stream checkpoints so state
# written under an older one is rebuilt, not misread.
ROLLUP_STATE_LAYOUT = 3

# Rows of an incremental rollup table.
ROLLUP_SCHEMA = ("customer_id string, window_start timestamp, avg_heart_rate double, "
                 "total_steps bigint, total_calories_burned double")


def period_window(ts: Column | str, period: str) -> Column:
    """The UTC day or Monday-start week window holding ``ts``."""
    length, slide, offset = PERIODS[period]
    return F.window(ts, length, slide, offset)


def activity_metrics() -> list[Column]:
    """Mean heart rate and summed steps and calories; NULL values are skipped."""
    return [
        F.avg("heart_rate").alias("avg_heart_rate"),
        F.sum("total_steps").cast("bigint").alias("total_steps"),
        F.sum("calories").alias("total_calories_burned"),
    ]


# ------------------------------------------------------------------ sources

def as_stream_path(path: str) -> str:
    """A path the file stream source accepts: folders and globs pass unchanged; a single
    file becomes a glob that matches only that file."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# ------------------------------------------------------------------ schema store

def stored_schema(spark: SparkSession, source_path: str, schema_dir: str) -> StructType:
    """The stream's schema: read from ``schema_dir`` if stored, else inferred from the
    files present now and stored there (written with Spark, so any shared filesystem
    works)."""
    if path_exists(spark, schema_dir):
        return StructType.fromJson(json.loads(spark.read.text(schema_dir).first()[0]))
    schema = spark.read.parquet(source_path).schema
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(schema_dir)
    return schema


def stream_checkpoint_dir(spark: SparkSession, store: TableStore, name: str) -> str:
    """The checkpoint folder of stream ``name`` writing into ``store``.

    Checkpoints live under the session's checkpoint root, but a checkpoint only makes
    sense together with the tables it wrote. The folder is therefore chosen by an id kept
    in the store's own folder: the same store finds its checkpoint again, and a new or
    emptied store starts a new one instead of skipping files it never received."""
    from claimslake.session import checkpoint_root
    marker = os.path.join(store.root, "_stream_ids", name)
    if path_exists(spark, marker):
        stream_id = spark.read.text(marker).first()[0]
    else:
        stream_id = uuid.uuid4().hex
        spark.createDataFrame([(stream_id,)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(marker)
    return os.path.join(checkpoint_root(spark), store.database, f"{name}-{stream_id}")


# ------------------------------------------------------------------ bronze and silver

def _finish(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def ingest_bronze(spark: SparkSession, source_path: str, store: TableStore, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every newly arrived activity file to ``customer_stream_raw``; returns the
    finished query."""
    schema = stored_schema(spark, source_path, os.path.join(checkpoint_dir, "schema"))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = underscore_columns(reader.parquet(source_path))
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(checkpoint_dir, "bronze"))
             .option("path", store.location(BRONZE_TABLE))
             .trigger(availableNow=True)
             .toTable(store.qualified(BRONZE_TABLE)))
    _finish(query)
    _tag(store, BRONZE_TABLE, "bronze", "Wearable activity readings as delivered")
    return query


def clean_activity(stream: DataFrame) -> DataFrame:
    """Silver activity rows: lowercased names, nothing dropped or deduplicated."""
    return lowercase_columns(stream)


def ingest_silver(spark: SparkSession, store: TableStore, checkpoint_dir: str) -> dict[str, int]:
    """Append the new bronze rows to ``customer_stream_clean`` and return the rule counts
    (``<rule>__passed`` / ``__failed`` / ``__unknown``) over all of its rows."""
    cleaned = clean_activity(spark.readStream.table(store.qualified(BRONZE_TABLE)))
    _finish(cleaned.writeStream.format("parquet")
            .option("checkpointLocation", os.path.join(checkpoint_dir, "silver"))
            .option("path", store.location(SILVER_TABLE))
            .trigger(availableNow=True)
            .toTable(store.qualified(SILVER_TABLE)))
    _tag(store, SILVER_TABLE, "silver", "Wearable activity readings with lowercased names")
    totals = count_rules(spark, store, checkpoint_dir)
    properties = ", ".join(f"'expectation.{key.replace('__', '.')}' = '{value}'"
                           for key, value in totals.items())
    spark.sql(f"ALTER TABLE {store.qualified(SILVER_TABLE)} SET TBLPROPERTIES ({properties})")
    return totals


def count_rules(spark: SparkSession, store: TableStore, checkpoint_dir: str) -> dict[str, int]:
    """Running totals of the quality rules over every bronze row.

    The totals are a streaming aggregate with a checkpoint of its own. Each micro-batch
    stores them under its number, so a repeated batch rewrites the same totals, and neither a
    stop nor a new catalog loses any."""
    rows = clean_activity(spark.readStream.table(store.qualified(BRONZE_TABLE)))
    folder = store.location(f"{SILVER_TABLE}_rule_counts")

    def keep(totals: DataFrame, batch_id: int) -> None:
        totals.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))

    _finish(rows.groupBy().agg(*rule_counters(RULES["customer_stream"])).writeStream
            .outputMode("complete").foreachBatch(keep)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "rule_counts"))
            .trigger(availableNow=True).start())
    if not path_exists(spark, folder):
        return {f"{rule}__{kind}": 0 for rule in RULES["customer_stream"]
                for kind in ("passed", "failed", "unknown")}
    newest = spark.read.parquet(folder).orderBy(F.desc("batch")).drop("batch").first()
    return newest.asDict()


def _tag(store: TableStore, name: str, layer: str, comment: str) -> None:
    store.spark.sql(f"COMMENT ON TABLE {store.qualified(name)} IS '{comment}'")
    store.spark.sql(f"ALTER TABLE {store.qualified(name)} SET TBLPROPERTIES ('quality' = '{layer}')")


# ------------------------------------------------------------------ batch rollups

def rollup(activity: DataFrame, period: str, keep_period: bool = False) -> DataFrame:
    """Per customer id (NULL a group) and period of ``activity_timestamp``: mean heart
    rate, summed steps and calories. The period is dropped unless ``keep_period``."""
    window = period_window("activity_timestamp", period)
    grouped = activity.groupBy("customer_id", window.alias("period")).agg(*activity_metrics())
    label = "date" if period == "day" else "week_start_date"
    columns = ["customer_id", *METRIC_COLUMNS]
    if keep_period:
        # UTC calendar date of the window start, whatever the session time zone.
        utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("period.start")) / 86400).cast("int"))
        grouped = grouped.withColumn(label, F.date_format(utc_day, "yyyy-MM-dd"))
        columns.insert(1, label)
    return grouped.select(*columns)


def daily_rollup(activity: DataFrame, keep_period: bool = False) -> DataFrame:
    """Daily activity per customer; one unlabelled row per active day by default."""
    return rollup(activity, "day", keep_period)


def weekly_rollup(activity: DataFrame, keep_period: bool = False) -> DataFrame:
    """Weekly (Monday-start) activity per customer; unlabelled rows by default."""
    return rollup(activity, "week", keep_period)


# ------------------------------------------------------------------ incremental rollups

def watermarked_windows(stream: DataFrame, period: str, delay: str = "10 minutes") -> DataFrame:
    """Incremental rollup of a (lowercased) activity stream per customer and window.

    Readings later than ``delay`` behind the newest reading seen so far may be dropped;
    all others are counted. Output columns: customer_id, window_start and the metrics."""
    window = period_window("activity_timestamp", period)
    return (stream.withWatermark("activity_timestamp", delay)
            .groupBy("customer_id", window.alias("window"))
            .agg(*activity_metrics())
            .select("customer_id", F.col("window.start").alias("window_start"), *METRIC_COLUMNS))


def run_watermarked_rollup(spark: SparkSession, source_path: str, store: TableStore, table: str,
                           checkpoint_dir: str, period: str, delay: str = "10 minutes") -> DataFrame:
    """Bring ``table`` up to date with the activity files and return one row per customer
    and window.

    A run takes all new files as one batch. Windows that the watermark has passed are
    appended to the table once and their files never change again. Those still open live in
    the stream's state, from which their values so far are read for the result; a later run
    completes them. The checkpoint makes a stopped run continue where it was.
    """
    schema = stored_schema(spark, source_path, os.path.join(checkpoint_dir, "schema"))
    stream = lowercase_columns(underscore_columns(spark.readStream.schema(schema).parquet(source_path)))
    state = os.path.join(checkpoint_dir, "rollup")
    _finish(watermarked_windows(stream, period, delay).writeStream
            .outputMode("append").format("parquet")
            .option("checkpointLocation", state)
            .option("path", store.location(table))
            .trigger(availableNow=True)
            .toTable(store.qualified(table)))
    _tag(store, table, "gold", f"Finished {period} windows of activity per customer")
    finished = spark.read.schema(ROLLUP_SCHEMA).parquet(store.location(table))
    return finished.unionByName(open_windows(spark, state))


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that a rollup stream has not finished, with their values so far.

    The state holds the aggregates' buffers in the order of ``activity_metrics``: sum and
    count of the heart rate, then the sums of steps and calories. They are copied, as the next
    run changes the state."""
    # The buffers' own names repeat; a cast renames them by position.
    value = F.col("value").cast(
        "struct<heart_rate: double, readings: bigint, steps: bigint, calories: double>")
    state = spark.read.format("statestore").load(checkpoint).select("key", value.alias("value"))
    ensure_checkpoint_dir(spark)
    buffers = state.checkpoint().select("key.*", "value.*")
    return buffers.select(
        "customer_id", F.col("window.start").alias("window_start"),
        F.try_divide("heart_rate", "readings").alias("avg_heart_rate"),
        F.col("steps").cast("bigint").alias("total_steps"),
        F.col("calories").alias("total_calories_burned"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; name one under the lake only when unset."""
    from claimslake.session import checkpoint_root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "lineage"))
