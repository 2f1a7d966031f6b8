"""Claims with what became of them.

Reimbursement and rejection rows are summed up per claim number before they are joined, so each
claims row stays one row and the claims are shuffled once, however many facts are drawn from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_outcomes(claims: DataFrame, reimbursement: DataFrame, rejected_claims: DataFrame) -> DataFrame:
    """Every claims row with totals over its claim number's reimbursement and rejection rows.

    Days are days since 1970. All totals are NULL for a claim without such rows:

    * ``payouts`` rows, ``payout_days`` over the ``dated_payouts``, ``approved`` money;
    * ``approvals`` rows with an approved amount, ``approval_days`` over the ``dated_approvals``;
    * ``refusals`` rows, ``reasons`` of them with a reason.
    """
    day = F.unix_date("reimbursement_date")
    approval_day = F.when(F.col("amount_approved").isNotNull(), day)
    paid = reimbursement.groupBy("claim_number").agg(
        F.count(F.lit(1)).alias("payouts"), F.sum(day).alias("payout_days"), F.count(day).alias("dated_payouts"),
        F.sum("amount_approved").alias("approved"), F.count("amount_approved").alias("approvals"),
        F.sum(approval_day).alias("approval_days"), F.count(approval_day).alias("dated_approvals"))
    refused = rejected_claims.groupBy("claim_number").agg(
        F.count(F.lit(1)).alias("refusals"), F.count("reason").alias("reasons"))
    # One row per claim number is small enough to look up, which spares sorting all claims by long texts.
    return claims.join(paid.hint("shuffle_hash"), "claim_number", "left") \
        .join(refused.hint("shuffle_hash"), "claim_number", "left")
