"""Provider facts: profit, settlement time, reimbursed and rejected claim counts.

A claim's outcome is read from the outcome tables: a claim with a reimbursement row was
reimbursed, one with a rejection row was rejected, one in neither is pending, and a claim
may be both. Two notions of "rejected" coexist on purpose:

* profit leaves out claims that have any rejection row;
* settlement time and the reimbursed count leave out combinations whose rejection
  carries a reason (a rejection row with a NULL reason counts as not rejected).

A claim with several reimbursement and rejection rows counts once per combination of them. All
metrics are computed in one pass over the claims, each with the totals of its outcome rows, so
combinations are multiplied out as numbers and never as rows. The per provider aggregate runs
with a map-side partial aggregate, so a hospital holding a large share of all claims never lands
whole in one task. The rejected count is per rejection row, not per combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL
from claimslake.plans.outcomes import with_outcomes


def provider_outcome_totals(claims: DataFrame, reimbursement: DataFrame,
                            rejected_claims: DataFrame, by_year: bool = False) -> DataFrame:
    """Per provider id (NULL a group), with ``by_year`` also per claim year: profit over
    never-rejected claims, mean settlement days, reimbursed combinations, never-rejected
    claims, claims with a rejection row, and rejection rows with a reason."""
    handled = with_outcomes(claims.select("claim_number", "provider_id", "claim_date", "amount_claimed"),
                            reimbursement, rejected_claims)
    never_rejected = F.col("refusals").isNull()
    approvals = F.coalesce("approvals", F.lit(0))
    pending = F.greatest(F.coalesce("payouts", F.lit(0)), F.lit(1)) - approvals  # combinations without approval
    # Combinations without approval add 0; those of an unknown amount claimed add nothing.
    profit = F.when(approvals == 0, F.lit(0)) \
        .when(F.col("amount_claimed").isNotNull(), F.col("amount_claimed") * approvals.cast("int") - F.col("approved")) \
        .when(pending > 0, F.lit(0))
    dated = F.when(F.col("claim_date").isNull(), F.lit(0)).otherwise(F.coalesce("dated_approvals", F.lit(0)))
    days = F.when(dated > 0, F.col("approval_days") - dated * F.unix_date("claim_date")).otherwise(F.lit(0))
    no_reason = F.when(never_rejected, F.lit(1)).otherwise(F.col("refusals") - F.col("reasons"))
    settled = F.sum(no_reason * (pending + dated))
    return handled.groupBy("provider_id", *([F.year("claim_date").alias("claim_year")] if by_year else [])).agg(
        F.sum(F.when(never_rejected, profit)).cast(TOTAL).alias("total_profit"),
        F.count_if(never_rejected).alias("kept_claims"),
        (F.sum(no_reason * days).cast("double") / F.nullif(settled, F.lit(0))).alias("average_settlement_time"),
        F.sum(no_reason * approvals).alias("total_reimburse_claims"),
        F.count("refusals").alias("refused_claims"),
        F.coalesce(F.sum("reasons"), F.lit(0)).alias("total_rejected_claims"),
    )


def provider_profit(claims: DataFrame, reimbursement: DataFrame,
                    rejected_claims: DataFrame) -> DataFrame:
    """Claimed minus approved, summed per provider over claims without any rejection row.

    A claim without reimbursement (or with a NULL approved amount) adds 0; a claim settled
    twice counts twice. Providers whose every claim was rejected are absent."""
    totals = provider_outcome_totals(claims, reimbursement, rejected_claims)
    return totals.where(F.col("kept_claims") > 0).select("provider_id", "total_profit")


def provider_settlement_time(claims: DataFrame, reimbursement: DataFrame,
                             rejected_claims: DataFrame) -> DataFrame:
    """Mean days from claim to reimbursement per provider, over combinations whose
    rejection reason is NULL; a pending claim counts as 0 days."""
    totals = provider_outcome_totals(claims, reimbursement, rejected_claims)
    return totals.select("provider_id", "average_settlement_time")


def provider_reimbursed_claims(claims: DataFrame, reimbursement: DataFrame,
                               rejected_claims: DataFrame) -> DataFrame:
    """Reimbursed combinations without a rejection reason, per provider (0 kept)."""
    totals = provider_outcome_totals(claims, reimbursement, rejected_claims)
    return totals.select("provider_id", "total_reimburse_claims")


def provider_rejected_claims(claims: DataFrame, rejected_claims: DataFrame) -> DataFrame:
    """Rejection rows with a stated reason per provider, among claims with a rejection."""
    pairs = claims.select("claim_number", "provider_id").join(
        rejected_claims.select("claim_number", "reason"), "claim_number")
    return pairs.groupBy("provider_id").agg(F.count("reason").alias("total_rejected_claims"))


def providers_agg_facts(claims: DataFrame, reimbursement: DataFrame,
                        rejected_claims: DataFrame, keep_all: bool = False) -> DataFrame:
    """The provider fact table: one row per non-NULL provider id present in all four
    metrics, i.e. with at least one never-rejected claim and one rejected claim.

    The provider table plays no part, so unknown provider ids appear. ``keep_all=True``
    keeps every provider with a claim instead, with NULL where a metric has no row."""
    totals = provider_outcome_totals(claims, reimbursement, rejected_claims)
    if keep_all:
        known = F.col("provider_id").isNotNull() & (F.col("refused_claims") > 0)
        totals = totals.withColumns({
            "total_profit": F.when(F.col("kept_claims") > 0, F.col("total_profit")),
            "total_rejected_claims": F.when(known, F.col("total_rejected_claims"))})
    else:
        totals = totals.where((F.col("kept_claims") > 0) & (F.col("refused_claims") > 0)
                              & F.col("provider_id").isNotNull())
    return totals.select("provider_id", "total_profit", "average_settlement_time", "total_reimburse_claims",
                         "total_rejected_claims")


def provider_facts_by_year(claims: DataFrame, reimbursement: DataFrame,
                           rejected_claims: DataFrame) -> DataFrame:
    """``providers_agg_facts`` for the claims of each calendar year alone, claims without a
    date being a year of their own (NULL)."""
    totals = provider_outcome_totals(claims, reimbursement, rejected_claims, by_year=True)
    return totals.where((F.col("kept_claims") > 0) & (F.col("refused_claims") > 0)
                        & F.col("provider_id").isNotNull()).select(
        "provider_id", "claim_year", "total_profit", "average_settlement_time",
        "total_reimburse_claims", "total_rejected_claims")
