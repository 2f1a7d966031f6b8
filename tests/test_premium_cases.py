"""Hand-worked premiums per agent. All rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from deliveries import rows_of

from claimslake.plans import insights


def test_premiums_follow_every_customer_row_of_an_agent(spark):
    agents = spark.createDataFrame([("A1", "Ann"), ("A2", "Bo"), ("A3", "Cy")], "agent_id string, name string")
    customers = spark.createDataFrame([("c1", "A1"), ("c2", "A1"), ("c3", "A2"), ("c4", None)],
                                      "customer_id string, agent_id string")
    policies = spark.createDataFrame([("P1", "c1", Decimal(10)), ("P2", "c1", Decimal(5)), ("P3", "c2", None),
                                      ("P4", "c3", Decimal(40)), ("P5", "c4", Decimal(99)), ("P6", None, Decimal(99))],
                                     "policy_number string, customer_id string, daily_premium decimal(18,2)")
    found = rows_of(insights.premium_by_agent(agents, customers, policies, order="DESC"))
    assert set(found) == {("A2", "Bo", 40), ("A1", "Ann", 15), ("A3", "Cy", None)}
    assert [row[0] for row in found if row[2]] == ["A2", "A1"]
    assert rows_of(insights.premium_for_agent(agents, customers, policies, "A1")) == [("A1", "Ann", 15)]
    assert rows_of(insights.premium_for_agent(agents, customers, policies, "A9")) == []
