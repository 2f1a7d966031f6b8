"""What wearables tell about customers: activity before claims, and when a device is worn.

Readings delivered again count once, with the largest valid value of each measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_readings(activity: DataFrame) -> DataFrame:
    """One row per customer and time of measurement; invalid values are NULL."""
    return activity.filter("customer_id IS NOT NULL").groupBy("customer_id", "activity_timestamp").agg(
        F.max(F.when(F.col("heart_rate") > 0, F.col("heart_rate"))).alias("heart_rate"),
        F.max(F.when(F.col("total_steps") >= 0, F.col("total_steps"))).alias("steps"))


def utc_day(timestamp: str):
    """Days since 1970-01-01, in UTC whatever the session's time zone."""
    return F.floor(F.unix_seconds(timestamp) / 86400).cast("int")


def activity_before_claims(claims: DataFrame, policies: DataFrame, activity: DataFrame,
                           days: int = 30) -> DataFrame:
    """Every claim and customer with readings in the ``days`` days before it: active days,
    steps a day and heart rate in that time, beside the customer's usual steps a day.

    The claim's own day is left out. A claim belongs to each holder of a policy it was made
    on; claims without a number or a date play no part."""
    daily = merged_readings(activity).groupBy("customer_id", utc_day("activity_timestamp").alias("day")).agg(
        F.sum("steps").alias("steps"), F.sum("heart_rate").alias("beats"), F.count("heart_rate").alias("measured"),
        F.lit(1).alias("active"))
    holders = policies.select("policy_number", "customer_id").distinct()
    asked = (claims.filter("claim_number IS NOT NULL AND claim_date IS NOT NULL")
             .join(holders, "policy_number").filter("customer_id IS NOT NULL")
             .select("customer_id", "claim_number", "claim_date", "treatment",
                     F.unix_date("claim_date").alias("day")).distinct())
    # Claim days take their place among the active days, so that one pass over a customer's days
    # sums what lies before each, and no claim is joined with its readings.
    both = daily.unionByName(asked.select("customer_id", "day").distinct(), allowMissingColumns=True)
    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, -1)
    always = Window.partitionBy("customer_id")
    sums = both.select(
        "customer_id", "day", "active",
        *(F.sum(name).over(before).alias(name + "_before") for name in ("active", "steps", "beats", "measured")),
        (F.sum("steps").over(always) / F.sum("active").over(always)).alias("usual_daily_steps"))
    known = sums.filter("active IS NULL AND active_before > 0").drop("active")
    return asked.join(known, ["customer_id", "day"]).select(
        "customer_id", "claim_number", "claim_date", "treatment", F.col("active_before").alias("active_days"),
        (F.col("steps_before") / F.col("active_before")).alias("avg_daily_steps"),
        F.try_divide("beats_before", "measured_before").alias("avg_heart_rate"), "usual_daily_steps")


def wear_periods(activity: DataFrame, max_pause: str = "1 hour") -> DataFrame:
    """The periods in which a customer wore the device without a pause longer than
    ``max_pause``, with the number of readings, the steps and the mean heart rate.

    Readings are joined to periods within each day first, then periods across days, so a
    customer with a large share of all readings is split over tasks."""
    pause = F.expr(f"INTERVAL {max_pause}")

    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start")
        follows = F.col("start") <= F.lag("end").over(order) + pause
        starts = F.when(follows, 0).otherwise(1)
        return (rows.withColumn("starts", starts).withColumn("period", F.sum("starts").over(order))
                .groupBy(*keys, "period").agg(
                    F.min("start").alias("start"), F.max("end").alias("end"),
                    *(F.sum(name).alias(name) for name in ("readings", "steps", "beats", "measured")))
                .drop("period"))

    rows = merged_readings(activity).select(
        "customer_id", utc_day("activity_timestamp").alias("day"), F.col("activity_timestamp").alias("start"),
        F.col("activity_timestamp").alias("end"), F.lit(1).alias("readings"), "steps",
        F.col("heart_rate").alias("beats"), F.col("heart_rate").isNotNull().cast("int").alias("measured"))
    return merged(merged(rows, "customer_id", "day"), "customer_id").select(
        "customer_id", F.col("start").alias("period_start"), F.col("end").alias("period_end"), "readings",
        F.col("steps").alias("total_steps"), F.try_divide("beats", "measured").alias("avg_heart_rate"))
