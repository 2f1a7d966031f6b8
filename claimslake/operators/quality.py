"""Named quality rules (expectations) and their pass / fail / unknown counts.

Rules only report; no row is ever dropped for failing one. A rule whose predicate
evaluates to NULL (for example ``amount > 0`` on a NULL amount) is counted as
``unknown`` rather than passed or failed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules per silver table, as SQL predicates over the lowercased column names.
RULES: dict[str, dict[str, str]] = {
    "customers": {
        "valid_customer": "customer_id IS NOT NULL",
        "valid_phone": "length(phone) = 10",
        "valid_family": "family_members >= 0",
    },
    "payments": {
        "valid_payment": "payment_id IS NOT NULL",
        "valid_policy": "policy_number IS NOT NULL",
        "valid_paid_amount": "paid_amount > 0",
    },
    "plans": {
        "valid_plan_id": "plan_id IS NOT NULL",
        "valid_deductible": "deductible > 0",
        "valid_coinsurance": "coinsurance > 0",
        "valid_out_of_pocket_maximum": "out_of_pocket_maximum > 0",
        "valid_daily_premium": "daily_premium > 0",
    },
    "policies": {
        "valid_policy": "policy_number IS NOT NULL AND policy_start_date <= policy_end_date",
        "valid_daily_premium": "daily_premium > 0",
        "valid_insurance_coverage": "insurance_coverage > 0",
    },
    "provider": {
        "valid_provider": "provider_id IS NOT NULL",
        "valid_phone": "length(phone) = 10",
    },
    "reimbursement": {
        "valid_claim": "claim_number IS NOT NULL",
        "valid_amount_approved": "amount_approved > 0",
    },
    "subscribers": {
        "valid_subscriber": "sub_id IS NOT NULL",
        "valid_phone": "length(phone) = 10",
    },
    "rejected_claims": {
        "valid_claim": "claim_number IS NOT NULL",
        "valid_rejection": "rejection_id IS NOT NULL",
    },
    "agents": {
        "valid_agent": "agent_id IS NOT NULL",
        "valid_phone": "length(phone) = 10",
    },
    "claims": {
        "valid_provider": "provider_id IS NOT NULL",
        "valid_policy": "policy_number IS NOT NULL",
        "valid_claim": "claim_number IS NOT NULL",
        "valid_amount_claimed": "amount_claimed > 0",
    },
    "customer_stream": {
        "valid_customer": "customer_id IS NOT NULL",
        "valid_heart_rate": "heart_rate > 0",
        "valid_steps": "total_steps >= 0",
        "valid_calories": "calories >= 0",
    },
}

REPORT_SCHEMA = "table_name string, rule string, passed bigint, failed bigint, unknown bigint"


def rule_counters(rules: Mapping[str, str]) -> list[Column]:
    """Three counting aggregates per rule, named ``<rule>__passed`` and so on."""
    counters = []
    for name, predicate in rules.items():
        outcome = F.expr(predicate)
        counters += [
            F.count_if(outcome).alias(f"{name}__passed"),
            F.count_if(~outcome).alias(f"{name}__failed"),
            F.count_if(outcome.isNull()).alias(f"{name}__unknown"),
        ]
    return counters


def broken_rules(rules: Mapping[str, str]) -> Column:
    """The names of the rules that a row breaks, in alphabetical order and joined by commas; NULL
    if it breaks none. A rule that cannot be judged is not broken."""
    names = F.array_compact(F.array(*(F.when(~F.expr(rules[name]), F.lit(name)) for name in sorted(rules))))
    return F.when(F.size(names) > 0, F.concat_ws(",", names))


def expectation_report(df: DataFrame, table_name: str, rules: Mapping[str, str]) -> DataFrame:
    """Count, in one pass over ``df``, the rows passing, failing and not judged by each rule.

    One row per rule: ``table_name``, ``rule``, ``passed``, ``failed``, ``unknown``.
    """
    totals = df.agg(*rule_counters(rules))
    stacked = ", ".join(
        f"'{name}', `{name}__passed`, `{name}__failed`, `{name}__unknown`" for name in rules
    )
    return totals.selectExpr(
        f"stack({len(rules)}, {stacked}) AS (rule, passed, failed, unknown)"
    ).select(F.lit(table_name).alias("table_name"), "rule",
             F.col("passed").cast("bigint"), F.col("failed").cast("bigint"),
             F.col("unknown").cast("bigint"))


def report_rows(table_name: str, rules: Mapping[str, str], metrics: Mapping[str, int]) -> list[tuple]:
    """Turn observed counters (from ``DataFrame.observe`` during a write) into report rows."""
    return [
        (table_name, name, int(metrics[f"{name}__passed"]), int(metrics[f"{name}__failed"]),
         int(metrics[f"{name}__unknown"]))
        for name in rules
    ]
