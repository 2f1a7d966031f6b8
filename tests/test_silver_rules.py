"""Silver recipes and quality rules on hand-built rows (all made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from claimslake.operators.quality import RULES, expectation_report
from claimslake.plans import silver


def test_subscribers_dedup_after_phone_standardisation(spark):
    # Made-up subscriber rows; the first two differ only in phone punctuation.
    raw = spark.createDataFrame([
        ("SUB_1", "Name,\nLtd", "Family", "-", "022-23456789"),
        ("SUB_1", "Name,\nLtd", "Family", "-", "(022) 23456789"),
        ("SUB_2", "Other", None, "m@example.org", "+91 98765-43210"),
        ("SUB_2", "Other", None, "m@example.org", "+91 98765-43210"),
    ], "Sub_ID string, Name string, Sub_Type string, Mail string, Phone string")
    rows = sorted(silver.clean_subscribers(raw).collect(), key=lambda r: r.sub_id)
    assert [tuple(r) for r in rows] == [
        ("SUB_1", "Name,\nLtd", "Family", None, "02223456789"),
        ("SUB_2", "Other", None, "m@example.org", "9876543210"),
    ]


def test_payments_keep_repeats_and_null_question_marks(spark):
    raw = spark.createDataFrame([
        ("PAY-1", "Policy-1", None, "120.50"),
        ("PAY-1", "Policy-1", None, "120.50"),
        ("PAY-2", "?", None, "?"),
        ("PAY-3", "Policy-2", None, "-15.00"),
        ("PAY-4", "Policy-2", None, "abc"),
    ], "Payment_ID string, Policy_Number string, Transaction_Date date, Paid_Amount string")
    out = silver.clean_payments(raw)
    assert out.columns == ["payment_id", "policy_number", "transaction_date", "paid_amount"]
    assert dict(out.dtypes)["paid_amount"] == "decimal(18,2)"
    rows = [tuple(r) for r in out.orderBy("payment_id").collect()]
    assert rows == [("PAY-1", "Policy-1", None, Decimal("120.50")),
                    ("PAY-1", "Policy-1", None, Decimal("120.50")),
                    ("PAY-2", None, None, None),
                    ("PAY-3", "Policy-2", None, Decimal("-15.00")),
                    ("PAY-4", "Policy-2", None, None)]


def test_dedup_keeps_rows_sharing_a_key(spark):
    raw = spark.createDataFrame([
        ("AGENT_1", "A", "a@x.org", "9876543210"),
        ("AGENT_1", "A", "a@x.org", "9876543210"),
        ("AGENT_1", "A", "other@x.org", "9876543210"),
        (None, None, None, None),
        (None, None, None, None),
    ], "Agent_ID string, Name string, Agent_Email string, Phone string")
    assert silver.clean_agents(raw).count() == 3


def test_expectation_counts_add_up(spark):
    raw = spark.createDataFrame([
        ("CLM-1", "Policy-1", "P1", None, "Dental_Care", Decimal("10.00")),
        ("CLM-2", None, "P1", None, "Dental_Care", Decimal("0.00")),
        (None, "Policy-1", None, None, None, None),
    ], "Claim_Number string, Policy_Number string, Provider_ID string, Claim_Date date, "
       "Treatment string, Amount_Claimed decimal(18,2)")
    claims = silver.clean_claims(raw)
    report = {r.rule: (r.passed, r.failed, r.unknown)
              for r in expectation_report(claims, "claims", RULES["claims"]).collect()}
    assert report == {
        "valid_provider": (2, 1, 0),
        "valid_policy": (2, 1, 0),
        "valid_claim": (2, 1, 0),
        "valid_amount_claimed": (1, 1, 1),
    }
    assert all(sum(v) == 3 for v in report.values())


def test_missing_rows_can_include_real_nulls(spark):
    from claimslake.plans.profiling import profile_missing_rows

    df = spark.createDataFrame([("A", " N/A "), ("B", None), ("C", "ok")], "id string, v string")
    assert [r.record_id for r in profile_missing_rows({"t": df}).collect()] == ["A"]
    assert sorted(r.record_id for r in profile_missing_rows({"t": df}, include_nulls=True).collect()) == ["A", "B"]


def test_silver_tables_as_sql_views(spark):
    from deliveries import SMALL

    from claimslake.sources.catalog import register_views
    from claimslake.sources.tables import RawTables

    tables = silver.SilverTables.from_raw(RawTables(spark, SMALL))
    register_views(tables, ["claims", "reimbursement"])
    n = spark.sql("SELECT count(*) FROM claims c JOIN reimbursement r USING (claim_number)").first()[0]
    assert n == tables.claims.join(tables.reimbursement, "claim_number").count()
