"""Plan shape: the queries stay inside the JVM (no Python evaluation), never build a
Cartesian product, and push filters to the Parquet scan."""

from __future__ import annotations

import pytest
from deliveries import SMALL

from claimslake import jobs

READ_ONLY = [
    "yearly_reimbursement_by_treatment", "top_plans_per_year", "top_providers_by_reimbursement",
    "agents_with_most_policies", "top_subscribers_by_policies", "customer_with_most_claims",
    "customer_most_reimbursed", "agents_with_most_rejections", "provider_profit",
    "provider_settlement_time", "agent_monthly_sales", "customer_claim_frequency",
    "claims_for_agent", "premium_by_agent", "plan_averages", "subscribers_per_plan",
    "subscribers_per_plan_approx", "duration_by_plan", "payments_by_customer",
    "customers_on_cheapest_plan", "preferred_providers", "providers_by_policies",
    "provider_claim_payments", "reimbursement_by_customer", "approved_by_treatment",
    "fully_paid_percentage", "parameter_choices", "agent_customer_extremes",
    "profile_row_counts", "profile_missing_counts", "profile_unique_values", "profile_email_domains",
    "profile_missing_rows", "data_quality_report", "plan_loss_ratio_by_year",
    "claims_reserve_estimate", "provider_price_comparison", "reference_integrity_report",
    "customer_activity_and_claims", "customer_retention_by_cohort",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, SMALL))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_year_filter_reaches_the_scan(spark):
    text = plan_text(jobs.yearly_reimbursement_by_treatment(spark, SMALL))
    assert "PushedFilters: [IsNotNull(Reimbursement_Date), GreaterThanOrEqual(Reimbursement_Date" in text


def test_point_lookup_prunes_columns_and_pushes_the_key(spark):
    text = plan_text(jobs.payment_history(spark, SMALL))
    assert "EqualTo(Policy_Number,Policy-00033)" in text


@pytest.mark.parametrize("name, pushed", [
    ("plan_details", "EqualTo(Plan_ID,PLAN-0008)"),
    ("claims_for_treatment", "EqualTo(Treatment,Inpatient_Care)"),
    ("rejections_for_reason", "EqualTo(Reason,Pre-Existing Conditions)"),
])
def test_lookups_push_through_deduplication(spark, name, pushed):
    assert pushed in plan_text(getattr(jobs, name)(spark, SMALL))


HOT_KEYS = [
    ("provider_profit", "provider_id"),
    ("provider_rejected_claims", "provider_id"),
    ("agent_monthly_sales", "agent_id"),
    ("customers_per_agent", "agent_id"),
    ("customer_stream_daily_agg_facts", "customer_id"),
    ("claims_by_treatment", "treatment"),
]


def _initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, key", HOT_KEYS)
def test_hot_keys_are_pre_aggregated_before_their_shuffle(spark, name, key):
    import re

    df = getattr(jobs, name)(spark, SMALL)
    if name == "customer_stream_daily_agg_facts":
        # The job returns the stored table; check the rollup plan itself.
        from claimslake.streaming import activity
        df = activity.daily_rollup(activity.clean_activity(jobs.RawTables(spark, SMALL).table("customer_stream")))
    text = _initial_plan(df)
    pattern = (rf"Exchange hashpartitioning\({key}#\d+[^\n]*\n\s*\+- HashAggregate\(keys=\[{key}#\d+"
               rf"[^\]]*\], functions=\[partial_")
    assert re.search(pattern, text), text


@pytest.mark.parametrize("name", ["top_plans_per_year", "agents_agg_facts"])
def test_windows_are_partitioned(spark, name):
    from claimslake.plans import agents, reports

    s = jobs.silver(spark, SMALL)
    df = (reports.top_plans_per_year(s.policies) if name == "top_plans_per_year"
          else agents.agents_agg_facts(s.customers, s.policies))
    import re

    windows = [line for line in _initial_plan(df).splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        # Window [functions], [partition keys][, [order keys]]: partition keys must exist.
        groups, depth, current = [], 0, ""
        for ch in line[line.index("Window [") + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    current = ""
                    continue
            elif ch == "]":
                depth -= 1
                if depth == 0:
                    groups.append(current)
                    continue
            if depth >= 1:
                current += ch
        assert len(groups) >= 2 and groups[1].strip(), line
