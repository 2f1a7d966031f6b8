"""Hand-worked cases for cover, wearables, paths, subtotals and persons. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import pytest
from deliveries import SMALL, rows_of

from claimslake import jobs
from claimslake.plans import agents, cover, paths, persons, wearables

POLICIES = "policy_number string, customer_id string, plan_id string, policy_start_date date, policy_end_date date, daily_premium decimal(18,2)"
CLAIMS = "claim_number string, policy_number string, claim_date date, treatment string, amount_claimed decimal(18,2)"
CUSTOMERS = "customer_id string, customer_name string, birthdate date, customers_email string, phone string"


def day(text):
    return text and dt.date.fromisoformat(text)


def policy(number, customer, start, end, plan="A", premium="1"):
    return number, customer, plan, day(start), day(end), premium and Decimal(premium)


@pytest.fixture()
def policies(spark):
    return spark.createDataFrame([
        policy("P1", "a", "2020-01-01", "2020-01-10"), policy("P2", "a", "2020-01-11", "2020-01-20"),
        policy("P3", "a", "2020-01-02", "2020-01-03"),  # within P1
        policy("P4", "a", "2020-02-01", "2020-02-01"), policy("P5", "a", "2020-03-09", "2020-03-01"),
        policy("P1", "b", "2020-01-15", None), policy("P6", None, "2020-01-25", "2020-01-26")], POLICIES)


def test_gaps_lie_between_covered_days(policies):
    assert rows_of(cover.customer_coverage_gaps(policies)) == [("a", day("2020-01-21"), day("2020-01-31"), 11)]


def test_claims_outside_cover_look_at_all_policies_of_all_holders(spark, policies):
    claims = spark.createDataFrame([
        ("C1", "P3", day("2020-01-20"), None, Decimal(5)),  # another policy covers the day
        ("C2", "P3", day("2020-01-25"), None, Decimal(5)), ("C3", "P4", day("2019-12-31"), None, None),
        ("C4", "P6", day("2020-01-25"), None, Decimal(5)), (None, "P1", day("2020-02-05"), None, Decimal(5)),
        ("C5", "P1", None, None, Decimal(5))], CLAIMS)
    paid = spark.createDataFrame([("C2", Decimal(3)), ("C2", None), (None, Decimal(9))],
                                 "claim_number string, amount_approved decimal(18,2)")
    found = {(row[0], row[4], row[5]) for row in rows_of(cover.claims_outside_cover(claims, policies, paid))}
    assert found == {("C2", 3, 5), ("C3", 0, None), (None, 0, 4)}


def test_survival_counts_running_policies_as_open(spark):
    table = spark.createDataFrame([
        policy("P1", "a", "2023-01-01", "2023-01-11"), policy("P2", "a", "2023-01-01", "2023-01-21"),
        policy("P3", "a", "2023-12-16", "2024-06-01"), policy("P4", "a", "2023-01-01", "2023-01-06"),
        policy("P4", "a", "2023-01-03", "2023-01-21"), policy("P5", "a", "2024-01-01", "2024-01-02")], POLICIES)
    # 10 days: one of four ends. 15 days: the running one is open. 20 days: the last two end.
    assert sorted(rows_of(cover.policy_survival_by_plan(table))) == [("A", 10, 4, 1, 0.75), ("A", 20, 2, 2, 0)]


def test_a_period_of_wear_crosses_midnight(spark):
    start = dt.datetime(2024, 1, 1, 22, tzinfo=dt.timezone.utc)
    minutes = [(0, 60, 5), (60, 80, None), (60, 70, -1), (119, None, 7), (150, 0, None), (211, 90, 1)]
    table = spark.createDataFrame([("a", start + dt.timedelta(minutes=at), rate, steps) for at, rate, steps in minutes]
                                  + [(None, start, 60, 1)],
                                  "customer_id string, activity_timestamp timestamp, heart_rate int, total_steps int")
    found = [(row.readings, row.total_steps, row.avg_heart_rate, row.period_end - row.period_start)
             for row in wearables.wear_periods(table).orderBy("period_start").collect()]
    assert found == [(4, 12, 70, dt.timedelta(minutes=150)), (1, 1, 90, dt.timedelta(0))]
    one = [row.readings for row in wearables.wear_periods(table, "2 days").collect()]
    assert one == [5]


def test_paths_need_later_days(spark):
    policies = spark.createDataFrame([(f"P{n}", f"c{n}") for n in range(4)], "policy_number string, customer_id string")
    made = {0: "x1 y2 x3", 1: "x1 y1", 2: "y1 x2", 3: "z5"}
    claims = spark.createDataFrame([
        ("C", f"P{n}", dt.date(2020, 1, int(claim[1])), claim[0], None) for n, listed in made.items()
        for claim in listed.split()], CLAIMS)
    found = {tuple(filter(None, row[:3])): row[3:] for row in rows_of(paths.treatment_paths(claims, policies, 0.25))}
    assert found == {("x",): (3, .75), ("y",): (3, .75), ("z",): (1, .25), ("x", "y"): (1, .25), ("x", "x"): (1, .25),
                     ("y", "x"): (2, .5), ("x", "y", "x"): (1, .25)}


def test_every_subtotal_equals_its_detail_rows(spark):
    silver = jobs.silver(spark, SMALL)
    found = agents.sales_totals(silver.customers, silver.policies).toPandas()
    columns = {"agent": "agent_id", "plan": "plan_id", "year": "start_year"}
    details = found[found.level == "agent+plan+year"]
    for level, rows in found.groupby("level"):
        keys = [columns[name] for name in level.split("+")] if level != "total" else []
        assert rows.policies.sum() == details.policies.sum() and rows.daily_premium.sum() == details.daily_premium.sum()
        assert len(rows) == (len(details.drop_duplicates(keys)) if keys else 1)


def edits(one, two):
    """Levenshtein distance by the textbook table."""
    row = list(range(len(two) + 1))
    for place, letter in enumerate(one, 1):
        last, row[0] = row[0], place
        for at, other in enumerate(two, 1):
            last, row[at] = row[at], min(row[at] + 1, row[at - 1] + 1, last + (letter != other))
    return row[-1]


def test_persons_equal_brute_force(spark):
    rng, rows = random.Random(8), []
    names = ["anna lee", "bo", "bob", "é", "maría josé pérez", "x y z", "anne leigh", "b"]
    for number in range(160):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            name.insert(rng.randrange(len(name) + 1), rng.choice("aeé "))
        rows.append((f"c{rng.randrange(130):03}", "".join(name).upper() if number % 5 else " " + "".join(name),
                     rng.choice([None, *(dt.date(1990, 1, 1 + n) for n in range(25))]),
                     rng.choice([None, "none", *(f"u{n}@x" for n in range(40))]),
                     rng.choice([None, "-", *(f"+9 {n}" for n in range(40))])))
    rows += [(None, "anna lee", None, "u1@x", "9"), ("c999", None, dt.date(1990, 1, 1), "u1@x", "9")]

    def keys(row):
        name = " ".join((row[1] or "").lower().split())
        return name, {("b", row[2]) if row[2] else None, ("e", row[3]) if "@" in (row[3] or "") else None,
                      ("p", "".join(filter(str.isdigit, row[4] or "")))} - {None, ("p", "")}

    person = {row[0]: row[0] for row in rows if row[0]}
    for one, two in itertools.combinations([row for row in rows if row[0]], 2):
        (name, values), (other, others) = keys(one), keys(two)
        if name and other and values & others and edits(name, other) <= 2:
            low, high = sorted((person[one[0]], person[two[0]]))
            person = {known: low if own == high else own for known, own in person.items()}
    expected = {(known, own, list(person.values()).count(own)) for known, own in person.items()}
    found = rows_of(persons.customers_same_person(spark.createDataFrame(rows, CUSTOMERS)))
    assert set(found) == expected and len(found) == len(expected)
    assert any(count > 2 for *_, count in expected)


def test_paths_take_a_row_per_customer_and_not_one_per_day(spark):
    days = [dt.date(2024, 1, day) for day in range(1, 29)]
    claims = spark.createDataFrame(
        [("P1", "dental", day) for day in days] + [("P1", "vision", days[0]), ("P2", "vision", days[3])],
        "policy_number string, treatment string, claim_date date")
    policies = spark.createDataFrame([("P1", "C1"), ("P2", "C2")], "policy_number string, customer_id string")
    found = paths.treatment_paths(claims, policies)
    assert {tuple(row) for row in found.collect()} == {
        ("dental", None, None, 1, 0.5), ("vision", None, None, 2, 1.0), ("dental", "dental", None, 1, 0.5),
        ("vision", "dental", None, 1, 0.5), ("dental", "dental", "dental", 1, 0.5),
        ("vision", "dental", "dental", 1, 0.5)}
    # Paths are unique per customer as they are joined, so no customer's paths are gathered again.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[customer_id#\d+L?, treatment_1", plan)
