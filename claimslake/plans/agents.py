"""Agent facts: monthly policy sales, premium and renewal totals.

All three metrics come from ``customers JOIN policies`` on ``customer_id``. Policies are
first aggregated per customer and start month, so the join and every later shuffle carry
at most thirteen rows per customer; an agent holding a fifth of all customers is summed
by partial aggregates rather than in one task. Months merge across years, and a NULL
start date is its own month (NULL).

"Renewals" are plain counts of policies with a start date: a customer's first policy
counts too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL


def agent_monthly_totals(customers: DataFrame, policies: DataFrame,
                         by_year: bool = False) -> DataFrame:
    """Per agent id (NULL a group) and start month: policies sold, premium, start dates.

    ``by_year=True`` keeps the start year (``start_year``) apart instead of merging years."""
    periods = [F.month("policy_start_date").cast("int").alias("start_month")]
    if by_year:
        periods.insert(0, F.year("policy_start_date").cast("int").alias("start_year"))
    keys = [c for c in ("start_year", "start_month") if by_year or c == "start_month"]
    per_customer = policies.groupBy("customer_id", *periods).agg(
        F.count("policy_number").alias("sold"),
        F.sum("daily_premium").alias("premium"),
        F.count("policy_start_date").alias("started"),
    )
    joined = per_customer.join(customers.select("customer_id", "agent_id"), "customer_id")
    return joined.groupBy("agent_id", *keys).agg(
        F.sum("sold").alias("policies_sold"),
        F.sum("premium").alias("premium"),
        F.sum("started").alias("started"),
    )


def agent_monthly_sales(customers: DataFrame, policies: DataFrame,
                        by_year: bool = False) -> DataFrame:
    """Policies sold per agent and calendar month of start (years merged unless
    ``by_year``)."""
    periods = ["start_year", "start_month"] if by_year else ["start_month"]
    return agent_monthly_totals(customers, policies, by_year).select(
        "agent_id", *periods, F.col("policies_sold").cast("bigint"))


def _agent_totals(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("agent_id").agg(
        F.sum("premium").cast(TOTAL).alias("total_premium_collected"),
        F.sum("started").cast("bigint").alias("number_of_renewing_customers"),
    )


def agent_premium(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Daily premiums summed over the policies of each agent's customers."""
    return _agent_totals(agent_monthly_totals(customers, policies)).select(
        "agent_id", "total_premium_collected")


def agent_renewals(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Policies with a start date per agent; agents without one are absent."""
    totals = _agent_totals(agent_monthly_totals(customers, policies))
    return totals.where(F.col("number_of_renewing_customers") > 0).select(
        "agent_id", "number_of_renewing_customers")


def agents_agg_facts(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Agent fact table: each agent's monthly sales rows, with the agent's premium and
    renewal totals repeated on every row.

    Equivalent to ``premium LEFT JOIN renewals LEFT JOIN monthly`` on non-NULL agent ids,
    computed from one monthly aggregate with per-agent window sums (at most thirteen
    rows per window partition). The NULL agent id matches nothing and so gives a single
    row carrying only its premium.
    """
    monthly = agent_monthly_totals(customers, policies)
    per_agent = Window.partitionBy("agent_id")
    known = F.col("agent_id").isNotNull()
    # Without an agent only the premium stays, so that agent's months become one row.
    return monthly.select(
        "agent_id",
        F.sum("premium").over(per_agent).cast(TOTAL).alias("total_premium_collected"),
        F.when(known, F.nullif(F.sum("started").over(per_agent), F.lit(0))).cast("bigint")
        .alias("number_of_renewing_customers"),
        F.when(known, F.col("start_month")).alias("start_month"),
        F.when(known, F.col("policies_sold")).cast("bigint").alias("policies_sold"),
    ).distinct()


def sales_totals(customers: DataFrame, policies: DataFrame) -> DataFrame:
    """Policies and their daily premium by agent, plan and start year, with every subtotal and
    the grand total; ``level`` names what a row is grouped by.

    A policy counts once for each agent of its customer; without a known customer it goes to
    the NULL agent. NULL is a plan and a year of its own."""
    sold = policies.groupBy("customer_id", "plan_id", F.year("policy_start_date").alias("start_year")).agg(
        F.count("*").alias("policies"), F.sum("daily_premium").alias("daily_premium"))
    agents = customers.select("customer_id", "agent_id").distinct()
    keys = ("agent_id", "plan_id", "start_year")
    totals = sold.join(agents, "customer_id", "left").cube(*keys).agg(
        *(F.grouping(key).alias(f"all_{key}") for key in keys), F.sum("policies").alias("policies"),
        F.coalesce(F.sum("daily_premium"), F.lit(0)).cast(TOTAL).alias("daily_premium"))
    level = F.concat_ws("+", *(F.when(F.col(f"all_{key}") == 0, name)
                               for key, name in zip(keys, ("agent", "plan", "year"))))
    return totals.select(F.when(level == "", "total").otherwise(level).alias("level"), *keys, "policies",
                         "daily_premium")
