"""Customer facts: renewals, claim frequency, premium ratio, settlement, reimbursement
ratio, rejections and invalid claims.

The fact table computes all metrics in one pass: each claims row gets the totals of its
reimbursement and rejection rows, is joined to its policy and summed per customer and claim
quarter. Metrics asked for alone join only what they need:

* ``claims JOIN policies`` per customer and claim quarter -> frequency, premium ratio,
  invalid claims;
* ``reimbursement JOIN claims JOIN policies`` -> settlement days and reimbursement ratio,
  rolled up from per-policy totals;
* ``rejected_claims JOIN claims JOIN policies`` -> rejections, rolled up from per-claim
  counts.

Rows of the outcome tables are never joined together here (a claim both reimbursed and
rejected would otherwise multiply). Quarters merge across years and a NULL claim date
is its own quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimslake.plans.outcomes import with_outcomes
from claimslake.plans.reports import roll_up


def customer_renewals(policies: DataFrame) -> DataFrame:
    """Policy rows with a policy number per customer id (NULL a group), first policy
    included."""
    return policies.groupBy("customer_id").agg(F.count("policy_number").alias("total_policy_renewals"))


def customer_quarter_totals(claims: DataFrame, policies: DataFrame,
                            by_year: bool = False, measures: Sequence[str] = ()) -> DataFrame:
    """Per customer id and claim quarter over ``claims JOIN policies``: pairs, claims with
    a number, summed premium, claims above the policy's coverage, and sums of further
    ``measures`` of the claims. Quarters of different years merge unless ``by_year``."""
    periods = {"year": F.year("claim_date")} if by_year else {}
    periods["quarter"] = F.quarter("claim_date")
    # Whether a claim has a number is all that is needed of it; the long text itself stays out of the shuffle.
    pairs = claims.select("policy_number", F.col("claim_number").isNotNull().alias("has_number"), "amount_claimed",
                          *(period.alias(name) for name, period in periods.items()), *measures).join(
        policies.select("policy_number", "customer_id", "daily_premium", "insurance_coverage").hint("shuffle_hash"),
        "policy_number")
    return pairs.groupBy("customer_id", *periods).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("has_number").alias("numbered"),
        F.sum("daily_premium").alias("premium"),
        F.count_if(F.col("amount_claimed") > F.col("insurance_coverage")).alias("invalid"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )


def _quarterly_metrics(claims: DataFrame, policies: DataFrame, by_year: bool = False,
                       measures: Sequence[str] = ()) -> DataFrame:
    quarters = customer_quarter_totals(claims, policies, by_year, measures)
    ratio = F.try_divide(F.col("premium").cast("double"), F.nullif(F.col("numbered"), F.lit(0)))
    return quarters.groupBy("customer_id").agg(
        F.avg(F.col("pairs").cast("double")).alias("average_claim_frequency"),
        F.avg(ratio).alias("quarterly_avg_ratio"),
        F.sum("invalid").cast("bigint").alias("invalid_claims"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )


def customer_claim_frequency(claims: DataFrame, policies: DataFrame,
                             by_year: bool = False) -> DataFrame:
    """Mean claims per quarter with claims; years merged unless ``by_year`` (then each
    year's quarter counts on its own)."""
    return _quarterly_metrics(claims, policies, by_year).select("customer_id", "average_claim_frequency")


def customer_premium_ratio(claims: DataFrame, policies: DataFrame,
                           by_year: bool = False) -> DataFrame:
    """Mean over quarters of summed daily premium per claim (years merged unless
    ``by_year``)."""
    return _quarterly_metrics(claims, policies, by_year).select("customer_id", "quarterly_avg_ratio")


def customer_invalid_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims asking more than the policy's insurance coverage."""
    return _quarterly_metrics(claims, policies).select("customer_id", "invalid_claims")


def _settlement_columns() -> list[Column]:
    return [
        F.try_divide(F.col("day_sum").cast("double"), F.nullif(F.col("day_count"), F.lit(0)))
        .alias("average_settlement_days"),
        F.try_divide(F.col("approved").cast("double"), F.nullif(F.col("claimed").cast("double"), F.lit(0.0)))
        .alias("reimbursement_to_claim_ratio"),
    ]


def _settlement_metrics(claims: DataFrame, policies: DataFrame,
                        reimbursement: DataFrame) -> DataFrame:
    combos = reimbursement.select("claim_number", "reimbursement_date", "amount_approved").join(
        claims.select("claim_number", "policy_number", "claim_date", "amount_claimed"),
        "claim_number")
    days = F.datediff("reimbursement_date", "claim_date")
    per_policy = combos.groupBy("policy_number").agg(
        F.sum(days).alias("day_sum"), F.count(days).alias("day_count"),
        F.sum("amount_approved").alias("approved"), F.sum("amount_claimed").alias("claimed"))
    per_customer = per_policy.join(policies.select("policy_number", "customer_id"), "policy_number") \
        .groupBy("customer_id").agg(
            F.sum("day_sum").alias("day_sum"), F.sum("day_count").alias("day_count"),
            F.sum("approved").alias("approved"), F.sum("claimed").alias("claimed"))
    return per_customer.select("customer_id", *_settlement_columns())


def customer_settlement_days(claims: DataFrame, policies: DataFrame,
                             reimbursement: DataFrame) -> DataFrame:
    """Mean days from claim to reimbursement over reimbursed claims."""
    return _settlement_metrics(claims, policies, reimbursement).select(
        "customer_id", "average_settlement_days")


def customer_reimbursement_ratio(claims: DataFrame, policies: DataFrame,
                                 reimbursement: DataFrame) -> DataFrame:
    """Total approved over total claimed, across reimbursed claims only."""
    return _settlement_metrics(claims, policies, reimbursement).select(
        "customer_id", "reimbursement_to_claim_ratio")


def customer_rejected_claims(claims: DataFrame, policies: DataFrame,
                             rejected_claims: DataFrame) -> DataFrame:
    """Rejection rows against each customer's claims, whatever the reason. The NULL
    customer id, if present, shows 0."""
    per_claim = rejected_claims.groupBy("claim_number").agg(F.count(F.lit(1)).alias("value"))
    per_policy = roll_up(per_claim, "claim_number", claims, "policy_number")
    per_customer = roll_up(per_policy, "policy_number", policies, "customer_id")
    return per_customer.select(
        "customer_id",
        F.when(F.col("customer_id").isNull(), F.lit(0)).otherwise(F.col("value"))
        .cast("bigint").alias("total_claims_rejected"))


def customers_agg_facts(claims: DataFrame, policies: DataFrame, reimbursement: DataFrame,
                        rejected_claims: DataFrame) -> DataFrame:
    """Customer fact table: one row per customer id holding a policy (NULL included),
    every metric attached by non-NULL id and left NULL (not 0) when missing."""
    dated = F.when(F.col("claim_date").isNotNull(), F.col("dated_payouts"))
    handled = with_outcomes(claims.select("policy_number", "claim_number", "claim_date", "amount_claimed"),
                            reimbursement, rejected_claims).withColumns({
        "day_sum": F.col("payout_days") - dated * F.unix_date("claim_date"),
        "day_count": dated,
        "claimed": F.col("amount_claimed") * F.col("payouts").cast("int"),
    })
    measures = ("day_sum", "day_count", "approved", "claimed", "refusals")
    totals = _quarterly_metrics(handled, policies, measures=measures)
    # A NULL id on either side never matches, as an equi-join requires.
    return customer_renewals(policies).join(totals, "customer_id", "left").select(
        "customer_id", "total_policy_renewals", "average_claim_frequency", "quarterly_avg_ratio",
        *_settlement_columns(), F.col("refusals").alias("total_claims_rejected"), "invalid_claims")
