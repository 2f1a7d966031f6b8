"""Business reports over the silver tables.

Inputs are silver DataFrames (lowercased names, exact repeats removed). Equi-joins never
match NULL keys, and repeated keys multiply rows, exactly as a plain join chain would.

Several reports walk a chain of joins (reimbursement -> claims -> policies -> customers
-> agents) only to add up a measure per entity at the end of the chain. Instead of
joining the wide rows and aggregating once, they aggregate at every step: each
intermediate result has one row per join key of the next step, so after the first join
only small aggregated rows are shuffled, and a hot key (one provider or agent holding a
third of the rows) is collapsed by the map-side partial aggregate before any exchange.
Because every step sums (or counts) what the previous step produced, the totals equal
those of the flat join, including NULL totals for groups whose values are all NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL
from claimslake.operators.ranking import rows_at_max, top_n

# The six treatment categories, with their report column names.
TREATMENTS = (
    "Inpatient_Care",
    "Outpatient_Care",
    "Prescription_Drugs",
    "Mental_Health_Care",
    "Dental_Care",
    "Vision_Care",
)


def year_range(col: str, start_year: int, end_year: int) -> Column:
    """``year(col) BETWEEN start AND end`` written as a date range, so Parquet row-group
    statistics can skip data."""
    return F.col(col).between(F.lit(dt.date(start_year, 1, 1)), F.lit(dt.date(end_year, 12, 31)))


def roll_up(measures: DataFrame, key: str, mapping: DataFrame, new_key: str | list[str],
            value: str = "value") -> DataFrame:
    """Move per-``key`` totals one step along a join chain.

    ``measures`` has one row per ``key`` and a ``value``; ``mapping`` links ``key`` to
    ``new_key`` (a repeated link multiplies, a missing one drops the row). Returns one row
    per ``new_key`` with the summed ``value``.
    """
    keys = [new_key] if isinstance(new_key, str) else list(new_key)
    joined = measures.join(mapping.select(key, *keys), key)
    return joined.groupBy(*keys).agg(F.sum(value).alias(value))


def yearly_reimbursement_by_treatment(claims: DataFrame, reimbursement: DataFrame,
                                      start_year: int = 2018, end_year: int = 2022) -> DataFrame:
    """Approved reimbursement per reimbursement year (bounds inclusive), one column per
    treatment. Treatments are matched exactly; other spellings add to no column but still
    make their year appear. Empty cells are 0; sums are rounded half up to 2 places."""
    paid = reimbursement.where(year_range("reimbursement_date", start_year, end_year)) \
        .select("claim_number", "reimbursement_date", "amount_approved")
    pairs = paid.join(claims.select("claim_number", "treatment"), "claim_number")
    sums = [
        F.round(F.coalesce(F.sum(F.when(F.col("treatment") == t, F.col("amount_approved"))),
                           F.lit(0)), 2).cast(TOTAL).alias(t.lower())
        for t in TREATMENTS
    ]
    return (pairs.groupBy(F.year("reimbursement_date").cast("int").alias("year"))
            .agg(*sums).orderBy("year"))


def top_plans_per_year(policies: DataFrame, start_year: int = 2018, end_year: int = 2021,
                       ranks: int = 3) -> DataFrame:
    """For each start year, the plans with the most policy rows at ranks 1..``ranks``
    (ties by plan id, NULL last). A rank without a plan is NULL."""
    counts = (policies.where(year_range("policy_start_date", start_year, end_year))
              .groupBy(F.year("policy_start_date").cast("int").alias("year"), "plan_id")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("plan_id").asc_nulls_last())))
    return (ranked.where(F.col("rank") <= ranks).groupBy("year")
            .agg(*[F.max(F.when(F.col("rank") == r, F.col("plan_id"))).alias(f"rank_{r}")
                   for r in range(1, ranks + 1)])
            .orderBy("year"))


def top_providers_by_reimbursement(reimbursement: DataFrame, claims: DataFrame,
                                   provider: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` provider names with the largest approved totals. Providers sharing a
    name merge; ties by name."""
    per_claim = reimbursement.groupBy("claim_number").agg(F.sum("amount_approved").alias("value"))
    per_provider = roll_up(per_claim, "claim_number", claims, "provider_id")
    per_name = roll_up(per_provider, "provider_id", provider, "provider_name")
    result = per_name.select("provider_name", F.col("value").cast(TOTAL).alias("total_reimbursement"))
    return top_n(result, n, [F.col("total_reimbursement").desc_nulls_last(),
                             F.col("provider_name").asc_nulls_last()])


def agents_with_most_policies(agents: DataFrame, customers: DataFrame,
                              policies: DataFrame) -> DataFrame:
    """Agents (id and name) whose customers hold the most distinct policy numbers; all ties.

    An agent id delivered with two names forms two groups. Policies without a number count
    0, so when there are only such, all agents with a policy tie."""
    holders = policies.select("customer_id", "policy_number").distinct()
    owners = customers.select("customer_id", "agent_id").distinct().join(
        agents.select("agent_id", F.col("name").alias("agent_name")), "agent_id")
    counts = (holders.join(owners, "customer_id")
              .groupBy("agent_id", "agent_name")
              .agg(F.count_distinct("policy_number").alias("policy_count")))
    return rows_at_max(counts, "policy_count")


def top_subscribers_by_policies(subscribers: DataFrame, customers: DataFrame,
                                policies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` subscribers (id and name) whose customers hold the most policy rows."""
    per_customer = policies.groupBy("customer_id").agg(F.count("policy_number").alias("value"))
    per_sub = roll_up(per_customer, "customer_id", customers, "sub_id")
    per_name = roll_up(per_sub, "sub_id", subscribers, ["sub_id", "name"])
    result = per_name.select("sub_id", F.col("name").alias("subscriber_name"),
                             F.col("value").cast("bigint").alias("policy_count"))
    return top_n(result, n, [F.col("policy_count").desc(), F.col("sub_id").asc_nulls_last(),
                             F.col("subscriber_name").asc_nulls_last()])


def customer_with_most_claims(customers: DataFrame, policies: DataFrame,
                              claims: DataFrame) -> DataFrame:
    """The customer (id and name) with the most claims. Claims without a known policy or
    customer pool into one NULL customer, which can win."""
    per_policy = claims.groupBy("policy_number").agg(F.count("claim_number").alias("value"))
    linked = per_policy.join(policies.select("policy_number", "customer_id"), "policy_number", "left")
    per_customer = linked.groupBy("customer_id").agg(F.sum("value").alias("value"))
    named = per_customer.join(
        customers.select(F.col("customer_id").alias("cid"), "customer_name"),
        F.col("customer_id") == F.col("cid"), "left")
    result = (named.groupBy(F.col("cid").alias("customer_id"), "customer_name")
              .agg(F.sum("value").cast("bigint").alias("claim_count")))
    return top_n(result, 1, [F.col("claim_count").desc(), F.col("customer_id").asc_nulls_last(),
                             F.col("customer_name").asc_nulls_last()])


def reimbursement_per_customer(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                               reimbursement: DataFrame) -> DataFrame:
    """Approved reimbursement summed per customer id and name (NULL when every approved
    amount is NULL). Only customers with a reimbursed claim appear."""
    per_claim = reimbursement.groupBy("claim_number").agg(F.sum("amount_approved").alias("value"))
    per_policy = roll_up(per_claim, "claim_number", claims, "policy_number")
    per_customer = roll_up(per_policy, "policy_number", policies, "customer_id")
    per_name = roll_up(per_customer, "customer_id", customers, ["customer_id", "customer_name"])
    return per_name.select("customer_id", "customer_name",
                           F.col("value").cast(TOTAL).alias("total_reimbursement_amount"))


def customer_most_reimbursed(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                             reimbursement: DataFrame) -> DataFrame:
    """The customer with the largest total approved reimbursement."""
    totals = reimbursement_per_customer(customers, policies, claims, reimbursement)
    return top_n(totals, 1, [F.col("total_reimbursement_amount").desc_nulls_last(),
                             F.col("customer_id").asc_nulls_last(),
                             F.col("customer_name").asc_nulls_last()])


def agents_with_most_rejections(agents: DataFrame, customers: DataFrame, policies: DataFrame,
                                claims: DataFrame, rejected_claims: DataFrame) -> DataFrame:
    """Agents (id and name) with the most rejection rows on their customers' claims,
    whatever the reason; all ties. A count, not a rate."""
    per_claim = rejected_claims.groupBy("claim_number").agg(F.count(F.lit(1)).alias("value"))
    per_policy = roll_up(per_claim, "claim_number", claims, "policy_number")
    per_customer = roll_up(per_policy, "policy_number", policies, "customer_id")
    per_agent = roll_up(per_customer, "customer_id", customers, "agent_id")
    per_name = roll_up(per_agent, "agent_id", agents, ["agent_id", "name"])
    counts = per_name.select("agent_id", "name",
                             F.col("value").cast("bigint").alias("rejected_claim_count"))
    return rows_at_max(counts, "rejected_claim_count")


# Claim outcome labels, from the outcome tables a claim appears in.
CLAIM_STATUSES = ("reimbursed", "rejected", "reimbursed and rejected", "pending")


def claim_status_summary(claims: DataFrame, reimbursement: DataFrame,
                         rejected_claims: DataFrame) -> DataFrame:
    """Claims per outcome: ``reimbursed`` (a reimbursement row, no rejection row),
    ``rejected`` (the reverse), ``reimbursed and rejected``, or ``pending`` (neither).

    Per status: ``claims`` (claim rows), ``total_claimed`` and ``total_approved`` (summed
    over the claims' reimbursement rows). The outcome tables are reduced to one row per
    claim number before the join, so a claim settled twice still counts once."""
    paid = reimbursement.groupBy("claim_number").agg(F.sum("amount_approved").alias("approved"),
                                                     F.lit(True).alias("reimbursed"))
    refused = rejected_claims.select("claim_number").distinct().withColumn("rejected", F.lit(True))
    rows = claims.select("claim_number", "amount_claimed") \
        .join(paid, "claim_number", "left").join(refused, "claim_number", "left")
    is_paid = F.col("reimbursed").isNotNull()
    is_refused = F.col("rejected").isNotNull()
    status = (F.when(is_paid & is_refused, F.lit(CLAIM_STATUSES[2]))
              .when(is_paid, F.lit(CLAIM_STATUSES[0]))
              .when(is_refused, F.lit(CLAIM_STATUSES[1]))
              .otherwise(F.lit(CLAIM_STATUSES[3])))
    return rows.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("amount_claimed").cast(TOTAL).alias("total_claimed"),
        F.sum("approved").cast(TOTAL).alias("total_approved"),
    )
