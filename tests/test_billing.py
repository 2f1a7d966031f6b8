"""Earned premium, double billing and the quarantine against brute force and hand-worked cases."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from deliveries import ODD, SMALL, rows_of

from claimslake import jobs
from claimslake.plans import billing
from claimslake.sources.tables import BATCH_TABLES

POLICIES = ("plan_id string, policy_number string, policy_start_date date, policy_end_date date, "
            "daily_premium decimal(18,2)")
CLAIMS = "claim_number string, policy_number string, provider_id string, treatment string, claim_date date"
PAID = "claim_number string, reimbursement_date date, amount_approved decimal(18,2)"


def test_premium_earned_equals_a_count_by_day(spark):
    draw, first = random.Random(5), dt.date(2023, 11, 20)
    rows = []
    for _ in range(150):
        start = first + dt.timedelta(draw.randrange(200))
        rows.append((draw.choice(["L1", "L2", "", None]), draw.choice(["P1", "P2", "P3", "P4", None]),
                     draw.choice([start, start, None]), start + dt.timedelta(draw.randrange(-5, 90)),
                     draw.choice([None, Decimal("1.50"), Decimal("2.25")])))
    best = defaultdict(Decimal)
    for plan, policy, start, end, premium in rows + rows[:20]:
        day = start
        while policy is not None and start is not None and day <= end:
            best[plan, policy, day] = max(best[plan, policy, day], premium or Decimal(0))
            day += dt.timedelta(1)
    money, running = defaultdict(Decimal), defaultdict(set)
    for (plan, policy, day), premium in best.items():
        money[plan, day.replace(day=1)] += premium
        running[plan, day.replace(day=1)].add(policy)
    found = billing.premium_earned_by_month(spark.createDataFrame(rows + rows[:20], POLICIES))
    assert dict(found.dtypes)["premium_earned"] == "decimal(38,2)"
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        ((*key, len(running[key]), money[key]) for key in money), key=str)


@pytest.mark.parametrize("max_days", [0, 7])
def test_double_billing_equals_all_pairs(spark, max_days):
    draw, first = random.Random(max_days), dt.date(1969, 12, 1)
    claims = [(draw.choice([f"N{draw.randrange(40)}", None]), draw.choice(["P1", "P2"]), draw.choice(["V1", "", None]),
               draw.choice(["dental", "Dental"]), first + dt.timedelta(draw.randrange(60))) for _ in range(200)]
    paid = [(f"N{draw.randrange(40)}", first, draw.choice([None, Decimal(5), Decimal(9)])) for _ in range(40)]
    sums = defaultdict(Decimal)
    for number, _, amount in set(paid):
        sums[number] += amount or 0
    expected = {}
    for one in claims:
        for two in claims:
            days = abs((one[4] - two[4]).days)
            if None not in one + two and one[0] < two[0] and one[1:4] == two[1:4] and days <= max_days:
                pair = one[0], two[0]
                twice = min(sums[one[0]], sums[two[0]]) if one[0] in sums and two[0] in sums else Decimal(0)
                expected[pair] = min(days, expected.get(pair, (days,))[0]), twice
    found = billing.suspected_double_billing(spark.createDataFrame(claims + claims[:9], CLAIMS),
                                             spark.createDataFrame(paid + paid[:9], PAID), max_days)
    rows = [tuple(row) for row in found.collect()]
    assert expected and len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_quarantined_rows_add_up_to_the_quality_report(spark, folder):
    found = rows_of(jobs.quality_quarantine(spark, folder, "set_aside"))
    counts = Counter()
    for table, _, rules, n in found:
        assert rules.split(",") == sorted(rules.split(","))
        counts.update({(table, rule): n for rule in rules.split(",")})
    failed = {(table, rule): n for table, rule, _, n, _ in rows_of(jobs.data_quality_report(spark, folder)) if n}
    assert failed and counts == failed
    store = jobs.store_for(spark, folder, "set_aside")
    assert sum(store.table(f"{table}_quarantine").count() for table in BATCH_TABLES) == sum(row[3] for row in found)
    assert rows_of(jobs.quality_quarantine(spark, folder, "set_aside").groupBy().sum("row_count")) == [
        (sum(row[3] for row in found),)]


def test_policies_are_not_shuffled_month_by_month(spark):
    day = dt.date
    policies = spark.createDataFrame(
        [("L1", "P1", day(2024, 1, 31), day(2024, 3, 1), Decimal("2.00")),
         ("L1", "P2", day(2024, 2, 1), day(2024, 2, 10), Decimal("1.00")),
         ("L1", "P2", day(2024, 2, 6), day(2024, 2, 15), Decimal("3.00")),
         (None, "P2", day(2024, 2, 6), day(2024, 2, 6), None)],
        POLICIES)
    earned = billing.premium_earned_by_month(policies)
    assert {tuple(row) for row in earned.collect()} == {
        ("L1", day(2024, 1, 1), 1, Decimal("2.00")), ("L1", day(2024, 2, 1), 2, Decimal("93.00")),
        ("L1", day(2024, 3, 1), 1, Decimal("2.00")), (None, day(2024, 2, 1), 1, Decimal("0.00"))}
    plan = earned._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*policy_number[^)]*month", plan)
