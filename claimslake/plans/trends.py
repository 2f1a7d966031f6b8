"""Studies over time and across tables: loss ratios, reserves, prices, retention, activity
beside claims, and how well the tables' ids fit together.

Inputs are silver DataFrames unless said otherwise. Every measure is summed per join key
before it is joined, and equal amounts are counted before medians are taken, so a key that
holds a large share of the rows is small by the time it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL
from claimslake.streaming.activity import period_window

DEFAULT_AS_OF = dt.date(2023, 12, 31)

# Child table, its id column and the table that the id refers to.
REFERENCES = (
    ("customers", "agent_id", "agents"),
    ("customers", "sub_id", "subscribers"),
    ("policies", "customer_id", "customers"),
    ("policies", "plan_id", "plans"),
    ("payments", "policy_number", "policies"),
    ("claims", "policy_number", "policies"),
    ("claims", "provider_id", "provider"),
    ("reimbursement", "claim_number", "claims"),
    ("rejected_claims", "claim_number", "claims"),
    ("customer_stream", "customer_id", "customers"),
)


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def plan_loss_ratio_by_year(policies: DataFrame, payments: DataFrame, claims: DataFrame,
                            reimbursement: DataFrame) -> DataFrame:
    """Premiums paid in, reimbursements approved and their ratio per plan and calendar year.

    Money counts once for every distinct plan of its policy or claim; that of an unknown one
    goes to the NULL plan, and that without a date to the NULL year. The ratio is NULL where
    no premium was paid."""
    plans = policies.select("policy_number", "plan_id").distinct()
    claim_plans = (claims.select("claim_number", "policy_number").distinct()
                   .join(plans, "policy_number", "left").select("claim_number", "plan_id").distinct())

    def per_plan(rows: DataFrame, key: str, date: str, amount: str, owners: DataFrame) -> DataFrame:
        totals = rows.groupBy(key, F.year(date).alias("year")).agg(F.sum(amount).alias(amount))
        return totals.join(owners, key, "left").select("plan_id", "year", amount)

    paid = per_plan(payments, "policy_number", "transaction_date", "paid_amount", plans)
    approved = per_plan(reimbursement, "claim_number", "reimbursement_date", "amount_approved",
                        claim_plans)
    totals = paid.unionByName(approved, allowMissingColumns=True).groupBy("plan_id", "year").agg(
        _or_zero(F.sum("paid_amount")).cast(TOTAL).alias("premiums_paid"),
        _or_zero(F.sum("amount_approved")).cast(TOTAL).alias("approved"))
    ratio = F.try_divide(F.col("approved").cast("double"), F.col("premiums_paid").cast("double"))
    return totals.withColumn("loss_ratio", ratio)


def claims_reserve_estimate(claims: DataFrame, reimbursement: DataFrame,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Approved so far and expected in the end per claim month (the chain-ladder method).

    Reimbursements are placed by their delay in calendar months. How much the approved total
    grows from one delay to the next is measured over all claim months old enough to show it,
    and applied to those that are not. Reimbursements before their claim or after ``as_of``
    are left out."""
    this_month = F.trunc(F.lit(as_of), "month")

    def months(later: Column, earlier: Column) -> Column:
        return F.months_between(later, earlier).cast("int")

    pairs = (reimbursement.filter(F.col("reimbursement_date") <= F.lit(as_of))
             .join(claims.select("claim_number", "claim_date"), "claim_number")
             .filter("claim_date <= reimbursement_date"))
    month = F.trunc("claim_date", "month")
    cells = pairs.groupBy(
        month.alias("claim_month"),
        months(F.trunc("reimbursement_date", "month"), month).alias("delay"),
    ).agg(_or_zero(F.sum("amount_approved")).alias("amount"))
    # From here on there is a row per claim month and delay at most.
    age = months(this_month, F.col("claim_month"))
    triangle = (cells.select("claim_month").distinct()
                .select("claim_month", F.explode(F.sequence(F.lit(0), age)).alias("delay"))
                .join(cells, ["claim_month", "delay"], "left")
                .select("claim_month", "delay", _or_zero(F.col("amount")).alias("amount"),
                        F.sum("amount").over(Window.partitionBy("claim_month").orderBy("delay"))
                        .alias("total")))
    total = _or_zero(F.col("total"))
    before, after = F.sum(total - F.col("amount")), F.sum(total)
    growth = triangle.filter("delay > 0").groupBy("delay").agg(
        F.when(before == 0, 1.0).otherwise(after.cast("double") / before.cast("double")).alias("factor"))
    # The growth at a delay still lies ahead of the claim months younger than that delay.
    ahead = (growth.select("factor", F.explode(F.sequence(F.lit(0), F.col("delay") - 1)).alias("age"))
             .groupBy(F.add_months(this_month, -F.col("age")).alias("claim_month"))
             .agg(F.product("factor").alias("growth")))
    latest = triangle.filter(F.col("delay") == age).select(
        "claim_month", total.cast(TOTAL).alias("approved_to_date"))
    return latest.join(ahead, "claim_month", "left").select(
        "claim_month", "approved_to_date",
        (F.col("approved_to_date").cast("double") * F.coalesce("growth", F.lit(1.0)))
        .alias("expected_total"))


def exact_medians(amounts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group from rows of (keys, value, ``n`` occurrences), with
    the group's number of occurrences as ``size``. Sorted and counted, never held in memory."""
    group = Window.partitionBy(*keys)
    counted = (amounts.groupBy(*keys, value).agg(F.sum("n").alias("n"))
               .withColumn("upto", F.sum("n").over(group.orderBy(value)))
               .withColumn("size", F.sum("n").over(group)))
    middle = [F.min(F.when(2 * F.col("upto") >= F.col("size") + more, F.col(value))) for more in (0, 1)]
    return counted.groupBy(*keys).agg(
        F.first("size").alias("size"), ((middle[0] + middle[1]) / 2).cast("double").alias("median"))


def provider_price_comparison(claims: DataFrame) -> DataFrame:
    """The median claimed amount per provider and treatment beside that of all providers.

    Only claims with a provider and a positive amount count; treatments are taken as written,
    NULL being one of them."""
    counts = (claims.filter("provider_id IS NOT NULL AND amount_claimed > 0")
              .groupBy("provider_id", "treatment", "amount_claimed").agg(F.count("*").alias("n")))
    own = exact_medians(counts, ["provider_id", "treatment"], "amount_claimed")
    peers = exact_medians(counts, ["treatment"], "amount_claimed").select(
        F.col("treatment").alias("peer_treatment"), F.col("median").alias("peer_median"))
    return own.join(peers, F.col("treatment").eqNullSafe(F.col("peer_treatment"))).select(
        "provider_id", "treatment", F.col("size").alias("claim_count"),
        F.col("median").alias("median_claimed"), "peer_median",
        (F.col("median") / F.col("peer_median")).alias("price_ratio"))


def reference_integrity(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """One row: how many rows of ``child`` have no id in ``column``, one that ``parent`` does
    not have, has once, or has several times."""
    used = child.groupBy(column).agg(F.count("*").alias("n"))
    known = parent.groupBy(column).agg(F.count("*").alias("copies"))
    missing, copies = F.col(column).isNull(), F.col("copies")
    cases = {"missing": missing, "unknown": ~missing & copies.isNull(),
             "matched_once": copies == 1, "matched_repeatedly": copies > 1}
    # Ids that only the parent has add nothing. A left join would first drop the parent's NULL ids, and a
    # table that is the child of one reference and the parent of another would be deduplicated twice.
    return used.join(known, column, "full").agg(
        *(_or_zero(F.sum(F.when(case, F.col("n")))).alias(name) for name, case in cases.items()))


def reference_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``reference_integrity`` for every reference between the tables."""
    report = None
    for table, column, parent in REFERENCES:
        row = reference_integrity(tables[table], column, tables[parent]).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(parent).alias("parent_table"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def customer_activity_and_claims(activity: DataFrame, policies: DataFrame,
                                 claims: DataFrame) -> DataFrame:
    """Active days, steps and heart rate of every customer with a wearable, beside the claims
    on their policies.

    Readings delivered again count once, with the largest valid value. A claim counts once
    for each customer who holds its policy."""
    readings = activity.filter("customer_id IS NOT NULL").groupBy("customer_id", "activity_timestamp").agg(
        F.max(F.when(F.col("heart_rate") > 0, F.col("heart_rate"))).alias("heart_rate"),
        F.max(F.when(F.col("total_steps") >= 0, F.col("total_steps"))).alias("steps"))
    days = readings.groupBy("customer_id", period_window("activity_timestamp", "day").alias("day")).agg(
        F.sum("steps").alias("steps"), F.sum("heart_rate").alias("beats"),
        F.count("heart_rate").alias("measured"))
    active = days.groupBy("customer_id").agg(
        F.count("*").alias("active_days"),
        (F.sum("steps") / F.count("*")).alias("avg_daily_steps"),
        F.try_divide(F.sum("beats"), F.sum("measured")).alias("avg_heart_rate"))
    holders = policies.select("policy_number", "customer_id").distinct()
    claimed = (claims.groupBy("policy_number")
               .agg(F.count("*").alias("n"), F.sum("amount_claimed").alias("amount"))
               .join(holders, "policy_number").groupBy("customer_id")
               .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    return active.join(claimed, "customer_id", "left").select(
        "customer_id", "active_days", "avg_daily_steps", "avg_heart_rate",
        _or_zero(F.col("n")).alias("claim_count"),
        _or_zero(F.col("amount")).cast(TOTAL).alias("amount_claimed"))


def customer_retention_by_cohort(policies: DataFrame) -> DataFrame:
    """Customers by the year of their first policy, and how many of them a policy covers in
    each year from then to the last year that any policy reaches.

    Policies without a customer or a date, or that end before they start, play no part;
    repeated rows change nothing."""
    used = policies.filter("customer_id IS NOT NULL AND policy_start_date <= policy_end_date")
    years = F.sequence(F.year("policy_start_date"), F.year("policy_end_date"))
    # A customer's first covered year is the year of their first start.
    covered = (used.select("customer_id", F.explode(years).alias("year")).distinct()
               .withColumn("cohort_year", F.min("year").over(Window.partitionBy("customer_id")))
               .groupBy("cohort_year", "year").agg(F.count("*").alias("covered")))
    last_year = used.agg(F.max(F.year("policy_end_date"))).scalar()
    cohorts = covered.filter("year = cohort_year").select(
        "cohort_year", F.col("covered").alias("cohort_size"), last_year.alias("last_year"))
    return (cohorts.select("cohort_year", "cohort_size",
                           F.explode(F.sequence("cohort_year", "last_year")).alias("year"))
            .join(covered, ["cohort_year", "year"], "left")
            .select("cohort_year", "year", "cohort_size", _or_zero(F.col("covered")).alias("covered"),
                    (_or_zero(F.col("covered")) / F.col("cohort_size")).alias("retention")))
