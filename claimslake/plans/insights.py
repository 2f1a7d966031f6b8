"""Parameterised insight queries for dashboards.

Inputs are silver DataFrames. Parameters are plain keyword arguments and are bound as
literals, never spliced into SQL text. ``order`` accepts ``ASC`` or ``DESC``.

Point lookups (one agent, one customer, one provider) filter the small side first, so
the large tables are probed through a selective join (broadcast once the filtered side
is known to be small at run time) instead of being aggregated whole and filtered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.functions.money import TOTAL
from claimslake.operators.ranking import sort_key, top_n
from claimslake.plans.reports import reimbursement_per_customer, roll_up

# Parameter defaults.
DEFAULT_AGENT_ID = "AGENT_0009"
DEFAULT_PLAN_ID = "PLAN-0008"
DEFAULT_POLICY_NUMBER = "Policy-00033"
DEFAULT_CUSTOMER_ID = "CUST_0005"
DEFAULT_PROVIDER_ID = "Provider_00059"
DEFAULT_TREATMENT = "Inpatient_Care"
DEFAULT_SUB_TYPE = "Family"
DEFAULT_REASON = "Pre-Existing Conditions"

# Treatment choices offered to dashboard users, in the order they are offered.
TREATMENT_CHOICES = (
    "Inpatient_Care",
    "Prescription_Drugs",
    "Vision_Care",
    "Outpatient_Care",
    "Mental_Health_Care",
    "Dental_Care",
)


def matching(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` occurs in ``keys``. A semi-join on a column passes below the
    removal of repeated rows, so a lookup cleans only the rows it is about."""
    return df.join(keys.select(column), column, "left_semi")


# ---------------------------------------------------------------- agents

def claims_for_agent(agents: DataFrame, customers: DataFrame, policies: DataFrame,
                     claims: DataFrame, agent_id: str = DEFAULT_AGENT_ID) -> DataFrame:
    """Number and claimed total of the claims on one agent's customers' policies, one row
    per name the agent has; no row when the agent has no claim."""
    agent = agents.where(F.col("agent_id") == F.lit(agent_id)).select("agent_id", "name")
    mine = customers.where(F.col("agent_id") == F.lit(agent_id)).select("customer_id", "agent_id")
    held = matching(policies, mine, "customer_id").select("policy_number", "customer_id") \
        .join(mine, "customer_id")
    rows = matching(claims, held, "policy_number").select("policy_number", "amount_claimed") \
        .join(held, "policy_number") \
        .join(agent, "agent_id")
    return rows.groupBy("name", "agent_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("amount_claimed").cast(TOTAL).alias("total_claim_amount"),
    )


def _premium_per_agent(agents: DataFrame, customers: DataFrame, policies: DataFrame) -> DataFrame:
    per_customer = policies.groupBy("customer_id").agg(F.sum("daily_premium").alias("premium"))
    per_agent = customers.select("customer_id", "agent_id").join(per_customer, "customer_id", "left") \
        .groupBy("agent_id").agg(F.sum("premium").alias("premium"))
    return agents.select("agent_id", F.col("name").alias("agent_name")) \
        .join(per_agent, "agent_id", "left") \
        .groupBy("agent_id", "agent_name") \
        .agg(F.sum("premium").cast(TOTAL).alias("total_premium_generated"))


def premium_by_agent(agents: DataFrame, customers: DataFrame, policies: DataFrame,
                     order: str = "ASC") -> DataFrame:
    """Every agent with the summed daily premium of their customers' policies (NULL
    without policies), sorted by the total, then agent id."""
    totals = _premium_per_agent(agents, customers, policies)
    return totals.orderBy(sort_key("total_premium_generated", order), F.col("agent_id").asc())


def premium_for_agent(agents: DataFrame, customers: DataFrame, policies: DataFrame,
                      agent_id: str = DEFAULT_AGENT_ID) -> DataFrame:
    """One agent's row(s) of ``premium_by_agent``; none if the agent is unknown."""
    wanted = F.col("agent_id") == F.lit(agent_id)
    mine = customers.where(wanted)
    return _premium_per_agent(agents.where(wanted), mine, matching(policies, mine, "customer_id"))


def _customers_per_agent(agents: DataFrame, customers: DataFrame) -> DataFrame:
    per_agent = customers.groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"))
    joined = agents.select("agent_id", "name").join(per_agent, "agent_id")
    return joined.groupBy("agent_id", "name").agg(F.sum("n").cast("bigint").alias("count"))


def customers_per_agent(agents: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer rows per agent id and name, largest first, then agent id."""
    counts = _customers_per_agent(agents, customers)
    return counts.orderBy(F.col("count").desc(), F.col("agent_id").asc())


def agent_customer_extremes(agents: DataFrame, customers: DataFrame) -> DataFrame:
    """Names of the agents with the most and the fewest customers (ties by agent id)."""
    counts = _customers_per_agent(agents, customers)
    return counts.agg(
        F.min_by("name", F.struct((-F.col("count")).alias("c"), F.col("agent_id"), F.col("name")))
        .alias("best_agent"),
        F.min_by("name", F.struct(F.col("count").alias("c"), F.col("agent_id"), F.col("name")))
        .alias("worst_agent"),
    )


# ---------------------------------------------------------------- plans

def rounded_mean(column: str, precision: int) -> Column:
    """The mean of a money column, rounded half up once from the exact sum and count."""
    cents = (F.sum(column) * 100).cast("decimal(38,0)")
    # Twice the mean in units of the last place, plus one, halved: rounds half up.
    unit = F.nullif(F.count(column).cast("decimal(20,0)") * F.lit(200), F.lit(0))
    doubled = F.abs(cents) * F.lit(2 * 10 ** precision) + F.count(column) * 100
    places = F.floor(F.try_divide(doubled - F.pmod(doubled, unit), unit))
    return F.signum(cents) * places / F.lit(10.0 ** precision) + F.lit(0.0)


def plan_averages(policies: DataFrame, plans: DataFrame, precision: int = 2,
                  order: str = "ASC") -> DataFrame:
    """Per sold plan: the plan's daily premium and the policies' coverage, averaged over
    the policies and rounded half up to ``precision`` places."""
    precision = int(precision)
    joined = policies.select("plan_id", "insurance_coverage").join(
        plans.select("plan_id", F.col("daily_premium").alias("plan_premium")), "plan_id")
    averages = joined.groupBy("plan_id").agg(
        rounded_mean("plan_premium", precision).alias("avg_premium"),
        rounded_mean("insurance_coverage", precision).alias("avg_insurance_coverage"),
    )
    return averages.orderBy(sort_key("avg_premium", order), F.col("plan_id").asc())


def _plan_subscriber_pairs(plans: DataFrame, policies: DataFrame, customers: DataFrame,
                           subscribers: DataFrame) -> DataFrame:
    """Distinct (plan id, subscriber id) pairs linked through policies and customers."""
    plan_customers = policies.select("plan_id", "customer_id").distinct() \
        .join(plans.select("plan_id").distinct(), "plan_id")
    customer_subs = customers.select("customer_id", "sub_id").distinct() \
        .join(subscribers.select("sub_id").distinct(), "sub_id")
    return plan_customers.join(customer_subs, "customer_id").select("plan_id", "sub_id")


def subscribers_per_plan(plans: DataFrame, policies: DataFrame, customers: DataFrame,
                         subscribers: DataFrame) -> DataFrame:
    """Distinct subscribers behind each plan's policies, most first, then plan id."""
    pairs = _plan_subscriber_pairs(plans, policies, customers, subscribers)
    counts = pairs.groupBy("plan_id").agg(F.count_distinct("sub_id").alias("subscriber_count"))
    return counts.orderBy(F.col("subscriber_count").desc(), F.col("plan_id").asc())


def subscribers_per_plan_approx(plans: DataFrame, policies: DataFrame, customers: DataFrame,
                                subscribers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct subscribers per plan from mergeable HyperLogLog sketches.

    Sketches are built map-side and merged, so no shuffle on (plan, subscriber) is
    needed. With ``lg_config_k = 14`` the relative standard error is under 1%; small
    counts are kept as exact coupon lists by the sketch, so they come out exact.
    """
    plan_customers = policies.select("plan_id", "customer_id").join(
        plans.select("plan_id").distinct(), "plan_id")
    customer_subs = customers.select("customer_id", "sub_id").join(
        subscribers.select("sub_id").distinct(), "sub_id")
    pairs = plan_customers.join(customer_subs, "customer_id")
    sketches = pairs.groupBy("plan_id").agg(F.hll_sketch_agg("sub_id", lg_config_k).alias("sketch"))
    return sketches.select("plan_id", F.hll_sketch_estimate("sketch").alias("subscriber_count")) \
        .orderBy(F.col("subscriber_count").desc(), F.col("plan_id").asc())


def plan_details(plans: DataFrame, plan_id: str = DEFAULT_PLAN_ID) -> DataFrame:
    """All columns of the plan rows with this id."""
    return plans.where(F.col("plan_id") == F.lit(plan_id))


def _duration_per_plan(policies: DataFrame, plans: DataFrame) -> DataFrame:
    joined = policies.select("plan_id", "policy_start_date", "policy_end_date").join(
        plans.select(F.col("plan_id").alias("known_plan_id")),
        F.col("plan_id") == F.col("known_plan_id"), "left")
    days = F.datediff("policy_end_date", "policy_start_date")
    mean = F.try_divide(F.sum(days).cast("decimal(30,0)"), F.count(days).cast("decimal(20,0)"))
    return joined.groupBy(F.col("known_plan_id").alias("plan_id")).agg(
        F.round(mean, 2).cast("double").alias("avg_policy_duration_new"))


def duration_by_plan(policies: DataFrame, plans: DataFrame) -> DataFrame:
    """Mean policy duration in days per plan (2 places); unknown plans pool under NULL."""
    return _duration_per_plan(policies, plans)


def duration_for_plan(policies: DataFrame, plans: DataFrame,
                      plan_id: str = DEFAULT_PLAN_ID) -> DataFrame:
    """Mean policy duration in days for one plan; no row if unknown or unsold."""
    wanted = F.col("plan_id") == F.lit(plan_id)
    return _duration_per_plan(policies.where(wanted), plans.where(wanted)) \
        .where(F.col("plan_id").isNotNull())


# ---------------------------------------------------------------- payments

def total_payments(payments: DataFrame) -> DataFrame:
    """The sum of all paid amounts, negatives included."""
    return payments.agg(F.sum("paid_amount").cast(TOTAL).alias("total_payments"))


def payment_history(payments: DataFrame, policy_number: str = DEFAULT_POLICY_NUMBER) -> DataFrame:
    """One policy's payments, oldest first, repeats kept."""
    return payments.where(F.col("policy_number") == F.lit(policy_number)) \
        .select("transaction_date", "paid_amount") \
        .orderBy(F.col("transaction_date").asc_nulls_last())


def _payments_per_customer(customers: DataFrame, policies: DataFrame,
                           payments: DataFrame) -> DataFrame:
    per_policy = payments.groupBy("policy_number").agg(F.sum("paid_amount").alias("value"))
    per_customer = roll_up(per_policy, "policy_number", policies, "customer_id")
    per_name = roll_up(per_customer, "customer_id", customers, ["customer_id", "customer_name"])
    return per_name.select("customer_id", "customer_name",
                           F.col("value").cast(TOTAL).alias("total_payments"))


def payments_by_customer(customers: DataFrame, policies: DataFrame, payments: DataFrame,
                         order: str = "ASC") -> DataFrame:
    """Total paid on each customer's policies, sorted by the total, then customer id."""
    totals = _payments_per_customer(customers, policies, payments)
    return totals.orderBy(sort_key("total_payments", order), F.col("customer_id").asc())


def payments_for_customer(customers: DataFrame, policies: DataFrame, payments: DataFrame,
                          customer_id: str = DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Total paid on one customer's policies; no row without a payment."""
    wanted = F.col("customer_id") == F.lit(customer_id)
    held = policies.where(wanted)
    return _payments_per_customer(customers.where(wanted), held,
                                  matching(payments, held, "policy_number"))


def fully_paid_percentage(payments: DataFrame, policies: DataFrame) -> DataFrame:
    """Percentage of paying policy numbers whose payments reach their due amount.

    Over ``payments JOIN policies`` per policy number, paid = summed paid amounts and
    due = summed daily premium (once per combined row). Both sides are aggregated per
    policy number first and the combined sums derived from the row counts, so the join
    sees one row per policy number on each side and needs no extra shuffle.
    """
    paid = payments.groupBy("policy_number").agg(
        F.sum("paid_amount").alias("paid"), F.count(F.lit(1)).alias("n_payments"))
    due = policies.groupBy("policy_number").agg(
        F.sum("daily_premium").alias("premium"), F.count(F.lit(1)).alias("n_policies"))
    both = paid.join(due, "policy_number")
    fully = (F.col("paid") * F.col("n_policies")) >= (F.col("premium") * F.col("n_payments"))
    return both.agg(
        F.try_divide(F.count_if(F.coalesce(fully, F.lit(False))).cast("double") * 100.0,
                     F.nullif(F.count(F.lit(1)), F.lit(0)).cast("double"))
        .alias("fully_paid_percentage"))


def customers_on_cheapest_plan(policies: DataFrame, plans: DataFrame,
                               customers: DataFrame) -> DataFrame:
    """Distinct customers holding a policy on the cheapest plan actually sold (tied
    plans all count); 0 if none."""
    rows = policies.select("plan_id", "customer_id") \
        .join(plans.select("plan_id", "daily_premium"), "plan_id") \
        .join(customers.select("customer_id").distinct(), "customer_id") \
        .where(F.col("daily_premium").isNotNull())
    per_price = rows.groupBy("daily_premium").agg(F.count_distinct("customer_id").alias("n"))
    return per_price.agg(
        F.coalesce(F.min_by("n", "daily_premium"), F.lit(0)).cast("bigint").alias("num_customers"))


# ---------------------------------------------------------------- providers

def preferred_providers(customers: DataFrame, agents: DataFrame, policies: DataFrame,
                        claims: DataFrame, provider: DataFrame,
                        customer_id: str = DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Providers one customer visited, most visits first (then provider id). Empty when
    the customer's agent is unknown."""
    wanted = F.col("customer_id") == F.lit(customer_id)
    person = customers.where(wanted).select("customer_id", "agent_id") \
        .join(agents.select("agent_id"), "agent_id")
    held = policies.where(wanted).select("policy_number", "customer_id")
    visits = held.join(person, "customer_id") \
        .join(matching(claims, held, "policy_number").select("policy_number", "provider_id"),
              "policy_number") \
        .join(provider.select("provider_id", "provider_name"), "provider_id")
    counts = visits.groupBy("provider_id", "provider_name").agg(F.count(F.lit(1)).alias("num_visits"))
    return counts.orderBy(F.col("num_visits").desc(), F.col("provider_id").asc())


def providers_by_policies(provider: DataFrame, claims: DataFrame, policies: DataFrame,
                          order: str = "DESC", n: int = 5) -> DataFrame:
    """The ``n`` provider names linked to the most (``DESC``) or fewest (``ASC``) distinct
    policies through claims; providers sharing a name merge; 0 allowed.

    The (provider, policy) links are named with an inner join, whose large side Spark
    can split when one provider holds a large share of all claims; names without any
    link are added back with 0 (a left join from the small provider table would put
    the hot provider's links on the side that cannot be split)."""
    linked = claims.select("provider_id", "policy_number").distinct() \
        .join(policies.select("policy_number").distinct(), "policy_number")
    names = provider.select("provider_id", "provider_name")
    counted = linked.join(names, "provider_id").groupBy("provider_name") \
        .agg(F.count_distinct("policy_number").alias("policies_sold"))
    all_names = names.select(F.col("provider_name").alias("name")).distinct()
    unlinked = all_names.join(counted, all_names["name"].eqNullSafe(counted["provider_name"]), "left_anti") \
        .select(F.col("name").alias("provider_name"))
    counts = counted.unionByName(unlinked.withColumn("policies_sold", F.lit(0).cast("bigint")))
    return top_n(counts, int(n), [sort_key("policies_sold", order),
                                  F.col("provider_name").asc_nulls_last()])


def provider_claim_payments(provider: DataFrame, claims: DataFrame, payments: DataFrame,
                            provider_id: str = DEFAULT_PROVIDER_ID,
                            match_on: str = "claim_number") -> DataFrame:
    """Distinct claims of one provider in all, with a payment and without one.

    By default payments are matched by the claim's *claim number* against the payment's
    policy number, which is how the dashboard has always counted (so few claims match);
    ``match_on="policy_number"`` matches the claim's policy number instead.

    The provider's claims are counted first (their distinct counts spread over tasks by
    claim number, however many claims the provider has) and the one-row result is then
    attached to the provider's rows; a provider without claims shows zeros.
    """
    if match_on not in ("claim_number", "policy_number"):
        raise ValueError("match_on must be 'claim_number' or 'policy_number'")
    wanted = F.col("provider_id") == F.lit(provider_id)
    mine = provider.where(wanted).select("provider_id", "provider_name")
    its_claims = claims.where(wanted).select("provider_id", "claim_number",
                                             F.col(match_on).alias("paid_key"))
    paid = payments.select(F.col("policy_number").alias("paid_key"), "payment_id")
    rows = its_claims.join(matching(paid, its_claims, "paid_key"), "paid_key", "left")
    claim = F.col("claim_number")
    counts = rows.groupBy("provider_id").agg(
        F.count_distinct(claim).alias("total_claims"),
        F.count_distinct(F.when(F.col("payment_id").isNotNull(), claim)).alias("claims_with_payments"),
        F.count_distinct(F.when(F.col("payment_id").isNull(), claim)).alias("claims_without_payments"),
    )
    measures = ("total_claims", "claims_with_payments", "claims_without_payments")
    return mine.join(counts, "provider_id", "left").groupBy("provider_id", "provider_name").agg(
        *[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


# ---------------------------------------------------------------- reimbursements

def reimbursement_by_customer(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                              reimbursement: DataFrame, order: str = "ASC") -> DataFrame:
    """Every reimbursed customer with the total approved (2 places), sorted; no limit."""
    totals = reimbursement_per_customer(customers, policies, claims, reimbursement)
    rounded = totals.withColumn("total_reimbursement_amount",
                                F.round("total_reimbursement_amount", 2).cast(TOTAL))
    return rounded.orderBy(sort_key("total_reimbursement_amount", order), F.col("customer_id").asc())


def reimbursement_for_customer(customers: DataFrame, policies: DataFrame, claims: DataFrame,
                               reimbursement: DataFrame,
                               customer_id: str = DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Total approved reimbursement for one customer; no row if nothing was reimbursed."""
    wanted = F.col("customer_id") == F.lit(customer_id)
    held = policies.where(wanted)
    made = matching(claims, held, "policy_number")
    totals = reimbursement_per_customer(customers.where(wanted), held, made,
                                        matching(reimbursement, made, "claim_number"))
    return totals.withColumn("total_reimbursement_amount",
                             F.round("total_reimbursement_amount", 2).cast(TOTAL))


def average_reimbursement(reimbursement: DataFrame) -> DataFrame:
    """Mean approved amount, zero and negative amounts included."""
    return reimbursement.agg(
        (F.sum("amount_approved").cast("double") / F.count("amount_approved"))
        .alias("average_reimbursed_amount"))


def approved_by_treatment(reimbursement: DataFrame, claims: DataFrame) -> DataFrame:
    """Reimbursement rows per treatment as written; the NULL treatment shows 0."""
    per_claim = reimbursement.groupBy("claim_number").agg(F.count(F.lit(1)).alias("value"))
    per_treatment = roll_up(per_claim, "claim_number", claims, "treatment")
    return per_treatment.select(
        "treatment",
        F.when(F.col("treatment").isNull(), F.lit(0)).otherwise(F.col("value"))
        .cast("bigint").alias("claims_approved"))


def approved_for_treatment(reimbursement: DataFrame, claims: DataFrame,
                           treatment: str = DEFAULT_TREATMENT) -> DataFrame:
    """Reimbursement rows for one treatment; no row when nothing matches."""
    wanted = F.col("treatment") == F.lit(treatment)
    pairs = reimbursement.select("claim_number").join(
        claims.where(wanted).select("claim_number", "treatment"), "claim_number")
    return pairs.groupBy("treatment").agg(F.count(F.lit(1)).alias("claims_approved"))


def average_claim(claims: DataFrame) -> DataFrame:
    """Mean claimed amount, zero and negative amounts included."""
    return claims.agg(
        (F.sum("amount_claimed").cast("double") / F.count("amount_claimed"))
        .alias("average_claim_amount"))


def claims_by_treatment(claims: DataFrame) -> DataFrame:
    """Claim rows per treatment as written (NULL a group)."""
    return claims.groupBy("treatment").agg(F.count(F.lit(1)).alias("total_claims_new"))


def claims_for_treatment(claims: DataFrame, treatment: str = DEFAULT_TREATMENT) -> DataFrame:
    """Claim rows for one treatment; no row when nothing matches."""
    return claims_by_treatment(claims.where(F.col("treatment") == F.lit(treatment)))


def subscribers_of_type(subscribers: DataFrame, sub_type: str = DEFAULT_SUB_TYPE) -> DataFrame:
    """Subscriber rows of one type; always one row."""
    return subscribers.agg(F.count_if(F.col("sub_type") == F.lit(sub_type)).alias("count"))


def rejections_for_reason(rejected_claims: DataFrame, reason: str = DEFAULT_REASON) -> DataFrame:
    """Rejection rows with one reason; no row when nothing matches."""
    return rejected_claims.where(F.col("reason") == F.lit(reason)) \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("num_rejected_claims"))


# ---------------------------------------------------------------- parameters

def parameter_choices(spark: SparkSession, agents: DataFrame, plans: DataFrame,
                      policies: DataFrame, customers: DataFrame, provider: DataFrame,
                      subscribers: DataFrame, rejected_claims: DataFrame) -> DataFrame:
    """Every value each dashboard parameter can take: distinct non-NULL values drawn from
    the data, plus the fixed treatment and sort-order choices."""
    drawn = [
        ("agent_id", agents, "agent_id"),
        ("plan_id", plans, "plan_id"),
        ("policy_number", policies, "policy_number"),
        ("customer_id", customers, "customer_id"),
        ("provider_id", provider, "provider_id"),
        ("sub_type", subscribers, "sub_type"),
        ("rejection_reason", rejected_claims, "reason"),
    ]
    parts = [df.select(F.lit(name).alias("parameter"), F.col(col).cast("string").alias("value")).distinct()
             for name, df, col in drawn]
    fixed = [("treatment", t) for t in TREATMENT_CHOICES] + [("sort_order", o) for o in ("ASC", "DESC")]
    parts.append(spark.createDataFrame(fixed, "parameter string, value string"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("value").isNotNull()).distinct().orderBy("parameter", "value")

