"""When customers are covered: gaps between policies, claims outside any cover, and how long
policies last.

Inputs are silver DataFrames. Repeated starts are merged before a customer's periods are put in
order, so a customer with very many policies has a row per day at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL

DEFAULT_AS_OF = dt.date(2023, 12, 31)


def covered_periods(policies: DataFrame) -> DataFrame:
    """Unbroken runs of covered days per customer: ``customer_id``, ``first_day``,
    ``last_day`` and ``day_before``, the customer's last covered day before the run.

    A policy covers its start, its end and the days between. Policies without a customer or a
    date, or that end before they start, cover nothing."""
    days = (policies.filter("customer_id IS NOT NULL AND policy_start_date <= policy_end_date")
            .groupBy("customer_id", "policy_start_date").agg(F.max("policy_end_date").alias("last_day")))
    customer = Window.partitionBy("customer_id").orderBy("policy_start_date")
    before = days.withColumn("day_before", F.max("last_day").over(
        customer.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.col("day_before").isNull() | (F.date_add("day_before", 1) < F.col("policy_start_date"))
    return (before.withColumn("run", F.sum(starts.cast("int")).over(customer))
            .groupBy("customer_id", "run").agg(
                F.min("policy_start_date").alias("first_day"), F.max("last_day").alias("last_day"),
                F.min_by("day_before", "policy_start_date").alias("day_before")).drop("run"))


def customer_coverage_gaps(policies: DataFrame) -> DataFrame:
    """The periods without any cover between a customer's policies."""
    return covered_periods(policies).filter("day_before IS NOT NULL").select(
        "customer_id", F.date_add("day_before", 1).alias("gap_start"), F.date_sub("first_day", 1).alias("gap_end"),
        (F.datediff("first_day", "day_before") - 1).alias("gap_days"))


def claims_outside_cover(claims: DataFrame, policies: DataFrame, reimbursement: DataFrame) -> DataFrame:
    """Claims made on days when none of the policy's customers had any cover, with the amount
    approved for them and the days since the last covered day.

    Another policy of the same customer is cover, too. Claims without a date or a known
    customer are left out."""
    holders = policies.filter("customer_id IS NOT NULL").select("policy_number", "customer_id").distinct()
    dated = claims.filter("claim_date IS NOT NULL")
    asked = dated.select("policy_number", "claim_date").distinct().join(holders, "policy_number")
    # Periods and claim days of a customer in one order: the last period to start by a claim's
    # day tells whether that day is covered.
    events = (covered_periods(policies).select("customer_id", F.col("first_day").alias("day"), "last_day")
              .unionByName(asked.select("customer_id", F.col("claim_date").alias("day")).distinct(),
                           allowMissingColumns=True))
    latest = F.last("last_day", ignorenulls=True).over(
        Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    covered = (events.withColumn("covered_to", latest).filter("last_day IS NULL")
               .select("customer_id", F.col("day").alias("claim_date"), "covered_to"))
    outside = (asked.join(covered, ["customer_id", "claim_date"]).groupBy("policy_number", "claim_date")
               .agg(F.max("covered_to").alias("covered_to"))
               .filter("covered_to IS NULL OR covered_to < claim_date"))
    approved = reimbursement.groupBy("claim_number").agg(F.sum("amount_approved").alias("approved"))
    return dated.join(outside, ["policy_number", "claim_date"]).join(approved, "claim_number", "left").select(
        "claim_number", "policy_number", "claim_date", "amount_claimed",
        F.coalesce("approved", F.lit(0)).cast(TOTAL).alias("amount_approved"),
        F.datediff("claim_date", "covered_to").alias("days_since_cover"))


def policy_survival_by_plan(policies: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of a plan's policies still running after each number of days at which one ended
    (the Kaplan-Meier estimate). Policies that run beyond ``as_of`` count as open.

    Rows of one plan and policy number are one policy, from the earliest start to the latest
    end; rows without a number or a date, that end before they start, or that start after
    ``as_of`` play no part. NULL is a plan of its own."""
    day = F.lit(as_of)
    runs = (policies.filter("policy_number IS NOT NULL AND policy_start_date <= policy_end_date")
            .filter(F.col("policy_start_date") <= day).groupBy("plan_id", "policy_number")
            .agg(F.min("policy_start_date").alias("start"), F.max("policy_end_date").alias("end")))
    lengths = runs.groupBy("plan_id", F.datediff(F.least("end", day), "start").alias("days")).agg(
        F.count("*").alias("policies"), F.count_if(F.col("end") <= day).alias("ended"))
    # From here on there is a row per plan and length at most.
    plan = Window.partitionBy("plan_id")
    at_risk = F.sum("policies").over(plan.orderBy(F.desc("days")))
    steps = lengths.withColumn("at_risk", at_risk).filter("ended > 0")
    left = F.collect_list((F.col("at_risk") - F.col("ended")) / F.col("at_risk")).over(plan.orderBy("days"))
    return steps.select("plan_id", "days", "at_risk", "ended", F.aggregate(
        left, F.lit(1.0), lambda product, share: product * share).alias("survival"))
