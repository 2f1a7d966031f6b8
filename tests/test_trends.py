"""Hand-worked cases for the studies over time. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from deliveries import ODD, SMALL, rows_of

from claimslake import jobs
from claimslake.plans import providers, trends

CLAIMS = "claim_number string, provider_id string, claim_date date, treatment string, amount_claimed decimal(18,2)"
REIMBURSEMENT = "claim_number string, reimbursement_date date, amount_approved decimal(18,2)"


def claim(number, date=None, provider=None, treatment=None, amount=None):
    return number, provider, date and dt.date.fromisoformat(date), treatment, amount and Decimal(amount)


def paid(number, date, amount):
    return number, dt.date.fromisoformat(date), amount and Decimal(amount)


def test_reserves_grow_by_the_delays_seen_in_older_months(spark):
    claims = spark.createDataFrame([claim("C1", "2023-10-05"), claim("C2", "2023-11-05"),
                                    claim("C3", "2023-12-05"), claim(None, "2023-12-05")], CLAIMS)
    reimbursement = spark.createDataFrame([
        paid("C1", "2023-10-20", "100"), paid("C1", "2023-11-01", "50"), paid("C1", "2023-12-31", "30"),
        paid("C2", "2023-11-30", "100"), paid("C2", "2023-12-01", "100"),
        paid("C3", "2023-12-06", "40"), paid("C3", "2024-01-01", "999"), paid("C3", "2023-12-04", "999"),
        paid("C3", "2023-12-31", None), paid(None, "2023-12-31", "999")], REIMBURSEMENT)
    found = rows_of(trends.claims_reserve_estimate(claims, reimbursement).orderBy("claim_month"))
    # From delay 0 to 1: (150 + 200) / (100 + 100); from 1 to 2: 180 / 150.
    assert found == [(dt.date(2023, 10, 1), 180, 180), (dt.date(2023, 11, 1), 200, 240),
                     (dt.date(2023, 12, 1), 40, pytest.approx(40 * 1.75 * 1.2))]


def test_reserves_without_money_and_without_rows(spark):
    claims = spark.createDataFrame([claim("C1", "2023-10-05")], CLAIMS)
    reimbursement = spark.createDataFrame([paid("C1", "2023-11-20", None)], REIMBURSEMENT)
    assert rows_of(trends.claims_reserve_estimate(claims, reimbursement)) == [(dt.date(2023, 10, 1), 0, 0)]
    assert rows_of(trends.claims_reserve_estimate(claims, reimbursement.limit(0))) == []


def test_medians_of_even_odd_and_tied_groups(spark):
    rows = [claim("C", provider="P1", treatment="A", amount=a) for a in ("1", "2", "2", "9")]
    rows += [claim("C", provider="P2", treatment="A", amount=a) for a in ("4", "8", "-5")]
    rows += [claim("C", provider="P2", amount="3"), claim("C", treatment="A", amount="100")]
    found = {row[:2]: row[2:] for row in rows_of(trends.provider_price_comparison(
        spark.createDataFrame(rows, CLAIMS)))}
    assert found == {("P1", "A"): (4, 2, 3, pytest.approx(2 / 3, abs=1e-6)), ("P2", "A"): (2, 6, 3, 2),
                     ("P2", None): (1, 3, 3, 1)}


def test_references_are_sorted_by_how_often_the_parent_has_the_id(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), ("x",), (None,)], "id string")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    assert rows_of(trends.reference_integrity(child, "id", parent)) == [(1, 1, 2, 1)]
    assert rows_of(trends.reference_integrity(child.limit(0), "id", parent)) == [(0, 0, 0, 0)]


def test_ids_that_only_the_parent_has_count_nowhere(spark):
    child = spark.createDataFrame([("a",), (None,), (None,), ("",)], "id string")
    parent = spark.createDataFrame([("a",), ("c",), ("d",), ("d",), (None,), (None,)], "id string")
    assert rows_of(trends.reference_integrity(child, "id", parent)) == [(2, 1, 1, 0)]


def test_tables_with_several_references_are_read_and_deduplicated_once(spark):
    report = jobs.reference_integrity_report(spark, SMALL)
    report.collect()
    final, _, _ = report._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")
    for table in ("claims", "policies", "customers"):
        assert final.count(f"/{table}.parquet") == 1, table


@pytest.mark.parametrize("source_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_reference_counts_add_up_to_the_tables(spark, source_dir):
    silver = jobs.silver(spark, source_dir)
    found = rows_of(jobs.reference_integrity_report(spark, source_dir))
    assert len(found) == len(trends.REFERENCES)
    for table, _, _, *counts in found:
        if table != "customer_stream":
            assert sum(counts) == silver.table(table).count()


def test_retention_counts_a_return_and_skips_unusable_policies(spark):
    day = dt.date
    policies = spark.createDataFrame([
        ("A", day(2018, 5, 1), day(2018, 6, 1)), ("A", day(2020, 12, 31), day(2021, 1, 1)),
        ("B", day(2018, 1, 1), day(2019, 1, 1)), ("B", day(2018, 1, 1), day(2019, 1, 1)),
        ("C", day(2025, 1, 1), day(2024, 1, 1)), ("D", None, day(2030, 1, 1)),
        (None, day(2001, 1, 1), day(2030, 1, 1)),
    ], "customer_id string, policy_start_date date, policy_end_date date")
    found = rows_of(trends.customer_retention_by_cohort(policies).orderBy("year"))
    assert found == [(2018, 2018, 2, 2, 1), (2018, 2019, 2, 1, .5), (2018, 2020, 2, 1, .5),
                     (2018, 2021, 2, 1, .5)]
    assert rows_of(trends.customer_retention_by_cohort(policies.limit(0))) == []


@pytest.mark.parametrize("source_dir", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_provider_facts_of_a_year_are_those_of_its_claims_alone(spark, source_dir):
    s = jobs.silver(spark, source_dir)
    found = providers.provider_facts_by_year(s.claims, s.reimbursement, s.rejected_claims).cache()
    assert not found.isEmpty()
    for year in ("2021", "NULL"):
        alone = s.claims.filter(f"year(claim_date) <=> {year}")
        want = providers.providers_agg_facts(alone, s.reimbursement, s.rejected_claims)
        got = found.filter(f"claim_year <=> {year}").drop("claim_year")
        assert sorted(rows_of(got)) == sorted(rows_of(want))
