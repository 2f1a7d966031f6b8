"""Hand-worked cases for the fact tables and insights whose NULL and join behaviour is
easy to get wrong. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from claimslake.plans import agents, customers, insights, providers, reports

CLAIMS = "claim_number string, policy_number string, provider_id string, claim_date date, treatment string, amount_claimed decimal(18,2)"
REIMB = "claim_number string, reimbursement_date date, amount_approved decimal(18,2)"
REJ = "rejection_id string, claim_number string, rejection_date date, reason string"
POL = "policy_number string, customer_id string, plan_id string, policy_start_date date, policy_end_date date, daily_premium decimal(18,2), insurance_coverage decimal(18,2)"
CUST = "customer_id string, customer_name string, agent_id string, sub_id string, sex string, birthdate date, family_members int, customers_email string, phone string"


@pytest.fixture()
def outcome_tables(spark):
    import datetime as dt
    d = dt.date
    claims = spark.createDataFrame([
        ("C1", "P1", "PR1", d(2020, 1, 1), "Dental_Care", Decimal("100.00")),   # settled twice
        ("C2", "P1", "PR1", d(2020, 1, 1), "Dental_Care", Decimal("50.00")),    # rejected twice
        ("C3", "P2", "PR1", d(2020, 1, 1), "Vision_Care", Decimal("30.00")),    # pending
        ("C4", "P2", "PR2", d(2020, 1, 1), "Vision_Care", Decimal("70.00")),    # rejected only
        ("C5", "P2", None, d(2020, 1, 1), "Vision_Care", Decimal("10.00")),     # no provider
    ], CLAIMS)
    reimbursement = spark.createDataFrame([
        ("C1", d(2020, 1, 11), Decimal("60.00")),
        ("C1", d(2020, 1, 21), Decimal("20.00")),
        ("C2", d(2020, 1, 5), Decimal("5.00")),
    ], REIMB)
    rejected = spark.createDataFrame([
        ("R1", "C2", d(2020, 2, 1), "Late Filing"),
        ("R2", "C2", d(2020, 2, 2), None),
        ("R3", "C4", d(2020, 2, 3), "Not Covered"),
    ], REJ)
    return claims, reimbursement, rejected


def test_provider_metrics_by_hand(outcome_tables):
    claims, reimbursement, rejected = outcome_tables
    profit = {r.provider_id: r.total_profit for r in providers.provider_profit(claims, reimbursement, rejected).collect()}
    # PR1: C1 twice (40 + 80) + C3 pending (0); PR2 has only a rejected claim; NULL kept.
    assert profit == {"PR1": Decimal("120.00"), None: Decimal("0.00")}
    settle = {r.provider_id: r.average_settlement_time
              for r in providers.provider_settlement_time(claims, reimbursement, rejected).collect()}
    # PR1 combos with NULL reason: C1 (10, 20 days), C2 x R2 (4 days), C3 pending (0).
    assert settle["PR1"] == pytest.approx((10 + 20 + 4 + 0) / 4)
    assert settle["PR2"] is None
    counts = {r.provider_id: r.total_reimburse_claims
              for r in providers.provider_reimbursed_claims(claims, reimbursement, rejected).collect()}
    assert counts == {"PR1": 3, "PR2": 0, None: 0}
    rejected_counts = {r.provider_id: r.total_rejected_claims
                       for r in providers.provider_rejected_claims(claims, rejected).collect()}
    assert rejected_counts == {"PR1": 1, "PR2": 1}
    facts = providers.providers_agg_facts(claims, reimbursement, rejected).collect()
    assert [(r.provider_id, r.total_profit, r.total_reimburse_claims, r.total_rejected_claims) for r in facts] \
        == [("PR1", Decimal("120.00"), 3, 1)]


def test_agents_fact_table_null_agent_row(spark):
    import datetime as dt
    cust = spark.createDataFrame([
        ("CU1", "A", "AG1", None, None, None, None, None, None),
        ("CU2", "B", None, None, None, None, None, None, None),
    ], CUST)
    pol = spark.createDataFrame([
        ("P1", "CU1", "PL1", dt.date(2020, 3, 1), None, Decimal("2.00"), None),
        ("P2", "CU1", "PL1", dt.date(2021, 3, 9), None, Decimal("3.00"), None),
        ("P3", "CU1", "PL1", None, None, None, None),
        ("P4", "CU2", "PL1", dt.date(2020, 5, 1), None, Decimal("7.00"), None),
    ], POL)
    rows = sorted((tuple(r) for r in agents.agents_agg_facts(cust, pol).collect()),
                  key=lambda r: (r[0] is None, r[0] or "", r[3] is None, r[3] or 0))
    assert rows == [
        ("AG1", Decimal("5.00"), 2, 3, 2),
        ("AG1", Decimal("5.00"), 2, None, 1),
        (None, Decimal("7.00"), None, None, None),
    ]


def test_months_without_an_agent_become_one_row(spark):
    import datetime as dt
    cust = spark.createDataFrame([("CU1", "A", None, None, None, None, None, None, None)] * 2, CUST)
    pol = spark.createDataFrame([
        ("P1", "CU1", "PL1", dt.date(2020, 3, 1), None, Decimal("2.00"), None),
        ("P2", "CU1", "PL1", dt.date(2020, 4, 1), None, Decimal("3.00"), None),
        ("P3", "CU1", "PL1", None, None, None, None),
    ], POL)
    assert [tuple(r) for r in agents.agents_agg_facts(cust, pol).collect()] == [(None, Decimal("10.00"), None, None, None)]
    assert agents.agents_agg_facts(cust, pol.limit(0)).collect() == []


def test_premium_ratio_counts_only_claims_with_a_number(spark):
    pol = spark.createDataFrame([("P1", "CU1", "PL1", None, None, Decimal("10.00"), None),
                                 ("P2", "CU2", "PL1", None, None, Decimal("10.00"), None)], POL)
    claims = spark.createDataFrame([("C1", "P1", None, None, None, None), (None, "P1", None, None, None, None),
                                    ("", "P1", None, None, None, None), (None, "P2", None, None, None, None)], CLAIMS)
    found = dict(map(tuple, customers.customer_premium_ratio(claims, pol).collect()))
    assert found == {"CU1": 15.0, "CU2": None}  # three premiums over two numbers; no number at all


def test_customer_facts_null_customer_and_missing_metrics(spark):
    import datetime as dt
    pol = spark.createDataFrame([
        ("P1", "CU1", "PL1", None, None, Decimal("10.00"), Decimal("50.00")),
        ("P2", None, "PL1", None, None, Decimal("1.00"), Decimal("1.00")),
        ("P3", "CU2", "PL1", None, None, Decimal("4.00"), Decimal("1.00")),
    ], POL)
    claims = spark.createDataFrame([
        ("C1", "P1", "PR1", dt.date(2020, 1, 5), "Dental_Care", Decimal("60.00")),
        ("C2", "P1", "PR1", dt.date(2021, 2, 5), "Dental_Care", Decimal("10.00")),
        ("C3", "P1", "PR1", dt.date(2020, 7, 5), "Dental_Care", Decimal("10.00")),
        ("C4", "P2", "PR1", dt.date(2020, 7, 5), "Dental_Care", Decimal("10.00")),
    ], CLAIMS)
    reimbursement = spark.createDataFrame([("C1", dt.date(2020, 1, 15), Decimal("30.00"))], REIMB)
    rejected = spark.createDataFrame([("R1", "C4", None, None)], REJ)
    rows = {r.customer_id: r for r in customers.customers_agg_facts(claims, pol, reimbursement, rejected).collect()}
    assert set(rows) == {"CU1", "CU2", None}
    cu1 = rows["CU1"]
    assert cu1.total_policy_renewals == 1
    assert cu1.average_claim_frequency == pytest.approx(1.5)      # Q1: 2 claims, Q3: 1 claim
    assert cu1.quarterly_avg_ratio == pytest.approx((20 / 2 + 10 / 1) / 2)
    assert cu1.average_settlement_days == pytest.approx(10.0)
    assert cu1.reimbursement_to_claim_ratio == pytest.approx(0.5)
    assert cu1.total_claims_rejected is None                      # no rejection: NULL, not 0
    assert cu1.invalid_claims == 1
    assert rows["CU2"].average_claim_frequency is None
    assert all(getattr(rows[None], c) is None for c in (
        "average_claim_frequency", "quarterly_avg_ratio", "average_settlement_days",
        "reimbursement_to_claim_ratio", "total_claims_rejected", "invalid_claims"))
    assert rows[None].total_policy_renewals == 1


def test_fully_paid_percentage_example(spark):
    pay = spark.createDataFrame([
        ("PAY-1", "P1", None, Decimal("10")), ("PAY-2", "P1", None, Decimal("10")),
        ("PAY-3", "P2", None, Decimal("15")), ("PAY-4", "P2", None, None),
    ], "payment_id string, policy_number string, transaction_date date, paid_amount decimal(18,2)")
    pol = spark.createDataFrame([
        ("P1", "CU1", "PL1", None, None, Decimal("10"), None),
        ("P2", "CU1", "PL1", None, None, Decimal("10"), None),
        ("P3", "CU1", "PL1", None, None, Decimal("10"), None),
    ], POL)
    assert insights.fully_paid_percentage(pay, pol).first()[0] == pytest.approx(50.0)
    empty = pay.limit(0)
    assert insights.fully_paid_percentage(empty, pol).first()[0] is None


def test_orphan_claims_pool_into_a_null_customer_that_can_win(spark):
    cust = spark.createDataFrame([("CU1", "A", None, None, None, None, None, None, None)], CUST)
    pol = spark.createDataFrame([("P1", "CU1", "PL1", None, None, None, None)], POL)
    claims = spark.createDataFrame(
        [("C1", "P1", None, None, None, None)] + [(f"C{i}", "P-unknown", None, None, None, None) for i in range(2, 5)],
        CLAIMS)
    top = reports.customer_with_most_claims(cust, pol, claims).collect()
    assert [tuple(r) for r in top] == [(None, None, 3)]


def test_agents_with_most_policies_keeps_all_ties(spark):
    agents_df = spark.createDataFrame([("AG1", "A", None, None), ("AG2", "B", None, None)],
                                      "agent_id string, name string, agent_email string, phone string")
    cust = spark.createDataFrame([("CU1", "X", "AG1", None, None, None, None, None, None),
                                  ("CU2", "Y", "AG2", None, None, None, None, None, None)], CUST)
    pol = spark.createDataFrame([("P1", "CU1", None, None, None, None, None),
                                 ("P1", "CU1", "PL2", None, None, None, None),
                                 ("P2", "CU2", None, None, None, None, None)], POL)
    rows = sorted(tuple(r) for r in reports.agents_with_most_policies(agents_df, cust, pol).collect())
    assert rows == [("AG1", "A", 1), ("AG2", "B", 1)]


def test_keep_all_providers_option(outcome_tables):
    claims, reimbursement, rejected = outcome_tables
    rows = {r.provider_id: r for r in providers.providers_agg_facts(
        claims, reimbursement, rejected, keep_all=True).collect()}
    assert set(rows) == {"PR1", "PR2", None}
    assert rows["PR2"].total_profit is None and rows["PR2"].total_rejected_claims == 1
    assert rows[None].total_rejected_claims is None


def test_by_year_keeps_years_apart(spark):
    import datetime as dt
    cust = spark.createDataFrame([("CU1", "A", "AG1", None, None, None, None, None, None)], CUST)
    pol = spark.createDataFrame([
        ("P1", "CU1", "PL1", dt.date(2020, 3, 1), None, None, None),
        ("P2", "CU1", "PL1", dt.date(2021, 3, 9), None, None, None),
    ], POL)
    merged = [tuple(r) for r in agents.agent_monthly_sales(cust, pol).collect()]
    assert merged == [("AG1", 3, 2)]
    split = sorted(tuple(r) for r in agents.agent_monthly_sales(cust, pol, by_year=True).collect())
    assert split == [("AG1", 2020, 3, 1), ("AG1", 2021, 3, 1)]
    claims = spark.createDataFrame([
        ("C1", "P1", None, dt.date(2020, 1, 5), None, None),
        ("C2", "P1", None, dt.date(2021, 1, 5), None, None),
    ], CLAIMS)
    assert customers.customer_claim_frequency(claims, pol).first().average_claim_frequency == 2.0
    assert customers.customer_claim_frequency(claims, pol, by_year=True).first().average_claim_frequency == 1.0


def test_approximate_subscriber_counts_are_exact_when_small(spark):
    from pyspark.sql import functions as F

    sizes = [1, 7, 42, 99, 150, 3000]
    pol_rows, cust_rows, sub_rows, plan_rows = [], [], [], []
    for size in sizes:
        plan = f"PLAN-{size}"
        plan_rows.append((plan,))
        for i in range(size):
            cust = f"CU-{size}-{i}"
            pol_rows.append((f"P-{size}-{i}", cust, plan, None, None, None, None))
            cust_rows.append((cust, None, None, f"SUB_{size}_{i}", None, None, None, None, None))
            sub_rows.append((f"SUB_{size}_{i}",))
    plans = spark.createDataFrame(plan_rows, "plan_id string")
    pol = spark.createDataFrame(pol_rows, POL)
    cust = spark.createDataFrame(cust_rows, CUST)
    subs = spark.createDataFrame(sub_rows, "sub_id string").withColumn("name", F.lit(None).cast("string"))
    approx = {r.plan_id: r.subscriber_count
              for r in insights.subscribers_per_plan_approx(plans, pol, cust, subs).collect()}
    for size in sizes:
        estimate = approx[f"PLAN-{size}"]
        if size < 100:
            assert estimate == size
        else:
            assert abs(estimate - size) <= 0.05 * size


def test_providers_by_policies_null_names_and_zero_links(spark):
    provider = spark.createDataFrame([("PR1", None, None), ("PR2", None, None), ("PR3", "Solo", None),
                                      (None, "Ghost", None)],
                                     "provider_id string, provider_name string, phone string")
    claims = spark.createDataFrame([("C1", "P1", "PR1", None, None, None), ("C2", "P2", "PR2", None, None, None),
                                    ("C3", "P9", "PR3", None, None, None)], CLAIMS)
    pol = spark.createDataFrame([("P1", None, None, None, None, None, None),
                                 ("P2", None, None, None, None, None, None)], POL)
    rows = [tuple(r) for r in insights.providers_by_policies(provider, claims, pol, n=10).collect()]
    assert sorted(rows, key=repr) == sorted([(None, 2), ("Solo", 0), ("Ghost", 0)], key=repr)


def test_facts_count_combinations_of_outcomes_and_leave_unknown_values_out(spark):
    import datetime as dt
    d = dt.date
    # Made up: one claim has two settlements and three rejections, others lack a date or an amount.
    claims = spark.createDataFrame([
        ("C1", "P1", "PR1", d(2020, 1, 1), "Dental_Care", Decimal("100.00")),
        ("C2", "P1", "PR1", None, "Dental_Care", Decimal("40.00")),
        ("C3", "P1", "PR1", d(2020, 1, 1), "Dental_Care", None),
        ("C4", "P1", "PR2", d(2020, 1, 1), "Dental_Care", None),
    ], CLAIMS)
    reimbursement = spark.createDataFrame([
        ("C1", d(2020, 1, 3), Decimal("10.00")), ("C1", d(2020, 1, 9), None),
        ("C2", d(2020, 1, 3), Decimal("30.00")),
        ("C3", d(2020, 1, 5), Decimal("7.00")), ("C4", None, Decimal("7.00")),
    ], REIMB)
    rejected = spark.createDataFrame([
        ("R1", "C1", None, None), ("R2", "C1", None, None), ("R3", "C1", None, "Late Filing")], REJ)
    policies = spark.createDataFrame([("P1", "CU1", "PL1", None, None, Decimal("1.00"), Decimal("99.00"))], POL)

    totals = {r.provider_id: r for r in
              providers.provider_outcome_totals(claims, reimbursement, rejected).collect()}
    # C2 earned 10; what C3 and C4 earned is unknown.
    assert (totals["PR1"].total_profit, totals["PR2"].total_profit) == (Decimal("10.00"), None)
    # C1: two rejections without a reason x (2 days, and 0 for the settlement without amount); C3: 4 days.
    assert totals["PR1"].average_settlement_time == pytest.approx((2 * 2 + 2 * 0 + 4) / 5)
    assert totals["PR2"].average_settlement_time is None
    assert totals["PR1"].total_reimburse_claims == 2 + 1 + 1

    facts = customers.customers_agg_facts(claims, policies, reimbursement, rejected).first()
    assert facts.average_settlement_days == pytest.approx((2 + 8 + 4) / 3)
    assert facts.reimbursement_to_claim_ratio == pytest.approx((10 + 30 + 7 + 7) / (100 + 100 + 40))
    assert (facts.total_claims_rejected, facts.invalid_claims) == (3, 1)


def test_claims_are_not_sorted_to_find_their_outcomes(spark, outcome_tables):
    policies = spark.createDataFrame([("P1", "K1", None, None, None, Decimal("1.00"), Decimal("60.00"))], POL)
    claims, reimbursement, rejected = outcome_tables
    for facts, joins, rows in (
            (providers.providers_agg_facts(claims, reimbursement, rejected), 2, 1),
            (customers.customers_agg_facts(claims, policies, reimbursement, rejected), 3, 1)):
        assert facts._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") == joins
        assert facts.count() == rows
