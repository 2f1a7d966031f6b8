"""What policies earn and what may have been billed twice."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL

DEFAULT_MAX_DAYS = 7
DAYS_OF_MONTH = range(1, 32)


def premium_earned_by_month(policies: DataFrame) -> DataFrame:
    """Per plan and month: the policies in force and the premium that they earn.

    A policy runs from its start to its end, both included, and earns its daily premium on each
    of these days. Rows with the same plan and policy number are one policy; where several of them
    run on a day, the largest premium counts, once. Rows without a number or a date, or that end
    before they start, are left out; a missing premium is 0, a missing plan a plan of its own."""
    months = F.sequence(F.trunc("policy_start_date", "month"), F.trunc("policy_end_date", "month"),
                        F.expr("INTERVAL 1 MONTH"))
    period = ["plan_id", "policy_number", "policy_start_date", "policy_end_date"]
    # Policies are brought together before their rows are spread over months, which then need no
    # further shuffle.
    rows_of_policy = F.count("*").over(Window.partitionBy("plan_id", "policy_number"))
    parts = (policies.filter("policy_number IS NOT NULL AND policy_start_date <= policy_end_date")
             .groupBy(*period).agg(F.max(F.coalesce("daily_premium", F.lit(0))).alias("premium"))
             .withColumn("periods", rows_of_policy)
             .select(*period, "premium", "periods", F.explode(months).alias("month"))
             .withColumn("first", F.day(F.greatest("policy_start_date", "month")))
             .withColumn("last", F.day(F.least("policy_end_date", F.last_day("month")))))
    days = F.col("last") - F.col("first") + 1
    single = parts.filter("periods = 1").select("plan_id", "month", (F.col("premium") * days).cast(TOTAL).alias("earned"))
    # Periods of one policy may overlap: a maximum per day of the month, not a row per day.
    daily = [F.max(F.when(F.lit(day).between(F.col("first"), F.col("last")), F.col("premium"))).alias(f"day_{day}")
             for day in DAYS_OF_MONTH]
    earned = reduce(add, (F.coalesce(f"day_{day}", F.lit(0)).cast(TOTAL) for day in DAYS_OF_MONTH))
    several = (parts.filter("periods > 1").groupBy("plan_id", "policy_number", "month").agg(*daily)
               .select("plan_id", "month", earned.cast(TOTAL).alias("earned")))
    return (single.unionByName(several).groupBy("plan_id", "month")
            .agg(F.count("*").alias("policies_in_force"), F.sum("earned").cast(TOTAL).alias("premium_earned")))


def suspected_double_billing(claims: DataFrame, reimbursement: DataFrame,
                             max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Pairs of claim numbers that may bill the same care: equal policy, provider and treatment,
    at most ``max_days`` apart.

    ``days_apart`` is the smallest distance, ``approved_twice`` the smaller of the two approved
    sums, 0 unless both were reimbursed. Claims with one of the five values missing take no part."""
    if max_days < 0:
        raise ValueError(f"max_days must not be negative, got {max_days}")
    care = ["policy_number", "provider_id", "treatment"]
    day = F.unix_date("claim_date")
    billed = (claims.select("claim_number", *care, "claim_date").dropna().distinct()
              .select("claim_number", *care, day.alias("day"), F.floor(day / (max_days + 1)).alias("period")))
    # Claims close enough are in the same period or in neighbouring ones, so that a claim meets
    # those of two periods and not all of the same care.
    earlier = billed.select(F.col("claim_number").alias("one"), *care, F.col("day").alias("day_one"),
                            F.col("period").alias("period_one"),
                            F.explode(F.array("period", F.col("period") + 1)).alias("period"))
    apart = F.abs(F.col("day") - F.col("day_one"))
    pairs = (earlier.join(billed, [*care, "period"])
             .filter((apart <= max_days) & (F.col("one") != F.col("claim_number"))
                     & ((F.col("period_one") < F.col("period")) | (F.col("one") < F.col("claim_number"))))
             .groupBy(F.least("one", "claim_number").alias("claim_number"),
                      F.greatest("one", "claim_number").alias("other_claim_number"))
             .agg(F.min(apart).cast("int").alias("days_apart")))
    approved = (reimbursement.filter("claim_number IS NOT NULL").distinct().groupBy("claim_number")
                .agg(F.coalesce(F.sum("amount_approved"), F.lit(0)).cast(TOTAL).alias("approved")))
    other = approved.select(F.col("claim_number").alias("other_claim_number"), F.col("approved").alias("approved_other"))
    both = F.when(F.col("approved").isNotNull() & F.col("approved_other").isNotNull(),
                  F.least("approved", "approved_other")).otherwise(F.lit(0))
    return (pairs.join(approved, "claim_number", "left").join(other, "other_claim_number", "left")
            .select("claim_number", "other_claim_number", "days_apart", both.cast(TOTAL).alias("approved_twice")))
