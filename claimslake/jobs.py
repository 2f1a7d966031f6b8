"""Runnable jobs: one function per query, taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the delivered tables (``claims.parquet`` and so on).
Query jobs clean the delivered tables inside their own plan and return a lazy
DataFrame; jobs that store tables (refreshes, silver and gold tables, streams) write to
a database of their own for that source folder and return the stored result.

Every parameterised job takes its parameters as keyword arguments with the dashboard
defaults.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.functions.columns import lowercase_columns
from claimslake.operators.quality import RULES, expectation_report
from claimslake.plans import agents as agent_facts
from claimslake.plans import customers as customer_facts
from claimslake.plans import (billing, cover, insights, paths, persons, profiling, refresh, reports,
                              trends, wearables)
from claimslake.plans import providers as provider_facts
from claimslake.plans.increments import SilverLoads
from claimslake.plans.silver import SilverTables, clean_payments
from claimslake.session import source_tag
from claimslake.sources import archives
from claimslake.sources.catalog import TableStore, register_views
from claimslake.streaming import activity, readings
from claimslake.sources.tables import BATCH_TABLES, RawTables


def silver(spark: SparkSession, source_dir: str) -> SilverTables:
    """Silver tables cleaned on the fly from a folder of delivered tables."""
    return SilverTables.from_raw(RawTables(spark, source_dir))


def stored_silver(spark: SparkSession, source_dir: str, database: str | None = None) -> SilverTables:
    """Silver tables as last stored by a refresh of this delivery: what dashboards read
    in production, so each question does not clean the deliveries again."""
    return SilverTables.from_store(store_for(spark, source_dir, database, "silver_refresh"))


def store_for(spark: SparkSession, source_dir: str, database: str | None = None,
              job: str = "shared") -> TableStore:
    """The table store of a job: a database for this job and source folder unless named, so
    that jobs running side by side never write each other's tables. Jobs given the same
    ``database`` share their tables."""
    return TableStore(spark, database or f"lake_{source_tag(source_dir)}_{job}")


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# ------------------------------------------------------------------ silver tables

def _silver_job(table: str):
    def job(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
        store = store_for(spark, source_dir, database, f"{table}_clean")
        return refresh.save_silver_table(store, table, _raw(spark, source_dir).table(table))
    job.__name__ = f"{table}_clean"
    job.__doc__ = (f"Store silver ``{table}_clean`` (with its quality rule counts) from the "
                   f"delivered ``{table}`` and return the stored rows.")
    return job


agents_clean = _silver_job("agents")
subscribers_clean = _silver_job("subscribers")
customers_clean = _silver_job("customers")
plans_clean = _silver_job("plans")
policies_clean = _silver_job("policies")
payments_clean = _silver_job("payments")
provider_clean = _silver_job("provider")
claims_clean = _silver_job("claims")
reimbursement_clean = _silver_job("reimbursement")
rejected_claims_clean = _silver_job("rejected_claims")


def standardize_subscriber_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered subscriber phone next to its standardised form."""
    from claimslake.functions.text import standardize_phone
    subs = _raw(spark, source_dir).subscribers
    return subs.select(F.col("Sub_ID").alias("sub_id"), F.col("Phone").alias("phone"),
                       standardize_phone("Phone").alias("standardized_phone"))


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass, fail and unknown counts of every quality rule on every silver table."""
    s = silver(spark, source_dir)
    parts = [expectation_report(s.table(t), t, RULES[t]) for t in BATCH_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quality_quarantine(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Set the silver rows that break a quality rule aside, so that their source can correct them;
    their number per record and rules broken. The silver tables keep them."""
    store = store_for(spark, source_dir, database, "quality_quarantine")
    return refresh.quarantine(store, silver(spark, source_dir))


# ------------------------------------------------------------------ refreshes

def bronze_batch_load(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Store the ten delivered tables as bronze ``<table>_raw``; row counts."""
    return refresh.load_bronze(store_for(spark, source_dir, database, "bronze_batch_load"), _raw(spark, source_dir).table)


def silver_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Store the ten silver tables from the delivered tables; row counts."""
    return refresh.refresh_silver(store_for(spark, source_dir, database, "silver_refresh"), _raw(spark, source_dir).table)


def gold_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Store the three fact tables from stored silver tables, of which only those with a changed
    delivery are cleaned again; row counts."""
    store = store_for(spark, source_dir, database, "gold_refresh")
    refresh.update_silver(store, _raw(spark, source_dir))
    return refresh.refresh_gold(store)


def batch_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Bronze, silver and gold in order; row counts of all 23 stored tables."""
    return refresh.refresh_all(store_for(spark, source_dir, database, "batch_refresh"), _raw(spark, source_dir).table)


def _gold_job(name: str):
    def job(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
        store = store_for(spark, source_dir, database, name)
        df = refresh.gold_tables(silver(spark, source_dir))[name]
        return store.save(df, name, "gold", refresh.GOLD_COMMENTS[name])
    job.__name__ = name
    job.__doc__ = f"Store gold ``{name}`` computed from the delivered tables; the stored rows."
    return job


providers_agg_facts = _gold_job("providers_agg_facts")
agents_agg_facts = _gold_job("agents_agg_facts")
customers_agg_facts = _gold_job("customers_agg_facts")


# ------------------------------------------------------------------ provider, agent, customer metrics

def provider_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claimed minus approved, summed per provider over claims without any rejection row."""
    s = silver(spark, source_dir)
    return provider_facts.provider_profit(s.claims, s.reimbursement, s.rejected_claims)


def provider_settlement_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from claim to reimbursement per provider, over combinations whose
    rejection reason is NULL; a pending claim counts as 0 days."""
    s = silver(spark, source_dir)
    return provider_facts.provider_settlement_time(s.claims, s.reimbursement, s.rejected_claims)


def provider_reimbursed_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursed combinations without a rejection reason, per provider (0 kept)."""
    s = silver(spark, source_dir)
    return provider_facts.provider_reimbursed_claims(s.claims, s.reimbursement, s.rejected_claims)


def provider_rejected_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejection rows with a stated reason per provider, among claims with a rejection."""
    s = silver(spark, source_dir)
    return provider_facts.provider_rejected_claims(s.claims, s.rejected_claims)


def agent_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies sold per agent and calendar month of start (years merged unless
    ``by_year``)."""
    s = silver(spark, source_dir)
    return agent_facts.agent_monthly_sales(s.customers, s.policies)


def agent_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily premiums summed over the policies of each agent's customers."""
    s = silver(spark, source_dir)
    return agent_facts.agent_premium(s.customers, s.policies)


def agent_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies with a start date per agent; agents without one are absent."""
    s = silver(spark, source_dir)
    return agent_facts.agent_renewals(s.customers, s.policies)


def customer_renewals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy rows with a policy number per customer id (NULL a group), first policy
    included."""
    return customer_facts.customer_renewals(silver(spark, source_dir).policies)


def customer_claim_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean claims per quarter with claims; years merged unless ``by_year`` (then each
    year's quarter counts on its own)."""
    s = silver(spark, source_dir)
    return customer_facts.customer_claim_frequency(s.claims, s.policies)


def customer_premium_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean over quarters of summed daily premium per claim (years merged unless
    ``by_year``)."""
    s = silver(spark, source_dir)
    return customer_facts.customer_premium_ratio(s.claims, s.policies)


def customer_settlement_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from claim to reimbursement over reimbursed claims."""
    s = silver(spark, source_dir)
    return customer_facts.customer_settlement_days(s.claims, s.policies, s.reimbursement)


def customer_reimbursement_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total approved over total claimed, across reimbursed claims only."""
    s = silver(spark, source_dir)
    return customer_facts.customer_reimbursement_ratio(s.claims, s.policies, s.reimbursement)


def customer_rejected_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejection rows against each customer's claims, whatever the reason. The NULL
    customer id, if present, shows 0."""
    s = silver(spark, source_dir)
    return customer_facts.customer_rejected_claims(s.claims, s.policies, s.rejected_claims)


def customer_invalid_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims asking more than the policy's insurance coverage."""
    s = silver(spark, source_dir)
    return customer_facts.customer_invalid_claims(s.claims, s.policies)


# ------------------------------------------------------------------ business reports

def yearly_reimbursement_by_treatment(spark: SparkSession, source_dir: str,
                                      start_year: int = 2018, end_year: int = 2022) -> DataFrame:
    """Approved reimbursement per reimbursement year (bounds inclusive), one column per
    treatment. Treatments are matched exactly; other spellings add to no column but
    still make their year appear. Empty cells are 0; sums are rounded half up to 2
    places."""
    s = silver(spark, source_dir)
    return reports.yearly_reimbursement_by_treatment(s.claims, s.reimbursement, start_year, end_year)


def top_plans_per_year(spark: SparkSession, source_dir: str, start_year: int = 2018,
                       end_year: int = 2021) -> DataFrame:
    """For each start year, the plans with the most policy rows at ranks 1..``ranks`` (ties
    by plan id, NULL last). A rank without a plan is NULL."""
    return reports.top_plans_per_year(silver(spark, source_dir).policies, start_year, end_year)


def top_providers_by_reimbursement(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` provider names with the largest approved totals. Providers sharing a name
    merge; ties by name."""
    s = silver(spark, source_dir)
    return reports.top_providers_by_reimbursement(s.reimbursement, s.claims, s.provider, n)


def agents_with_most_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents (id and name) whose customers hold the most distinct policy numbers; all
    ties."""
    s = silver(spark, source_dir)
    return reports.agents_with_most_policies(s.agents, s.customers, s.policies)


def top_subscribers_by_policies(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` subscribers (id and name) whose customers hold the most policy rows."""
    s = silver(spark, source_dir)
    return reports.top_subscribers_by_policies(s.subscribers, s.customers, s.policies, n)


def customer_with_most_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer (id and name) with the most claims. Claims without a known policy or
    customer pool into one NULL customer, which can win."""
    s = silver(spark, source_dir)
    return reports.customer_with_most_claims(s.customers, s.policies, s.claims)


def customer_most_reimbursed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer with the largest total approved reimbursement."""
    s = silver(spark, source_dir)
    return reports.customer_most_reimbursed(s.customers, s.policies, s.claims, s.reimbursement)


def agents_with_most_rejections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agents (id and name) with the most rejection rows on their customers' claims,
    whatever the reason; all ties. A count, not a rate."""
    s = silver(spark, source_dir)
    return reports.agents_with_most_rejections(s.agents, s.customers, s.policies, s.claims,
                                               s.rejected_claims)


def claim_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims per outcome: ``reimbursed`` (a reimbursement row, no rejection row),
    ``rejected`` (the reverse), ``reimbursed and rejected``, or ``pending`` (neither)."""
    s = silver(spark, source_dir)
    return reports.claim_status_summary(s.claims, s.reimbursement, s.rejected_claims)


# ------------------------------------------------------------------ trends

def provider_facts_by_year(spark: SparkSession, source_dir: str,
                           database: str | None = None) -> DataFrame:
    """Store the provider fact table per claim year, so that years can be compared; the
    stored rows."""
    s = silver(spark, source_dir)
    facts = provider_facts.provider_facts_by_year(s.claims, s.reimbursement, s.rejected_claims)
    store = store_for(spark, source_dir, database, "provider_facts_by_year")
    return store.save(facts, "provider_facts_by_year", "gold",
                      "Per provider and claim year: profit, settlement time, reimbursed and rejected claims")


def plan_loss_ratio_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Premiums paid in, reimbursements approved and their ratio per plan and year."""
    s = silver(spark, source_dir)
    return trends.plan_loss_ratio_by_year(s.policies, s.payments, s.claims, s.reimbursement)


def claims_reserve_estimate(spark: SparkSession, source_dir: str,
                            as_of: dt.date | str = trends.DEFAULT_AS_OF) -> DataFrame:
    """Per claim month, the amount approved by ``as_of`` and the total expected once late
    reimbursements have arrived, to size reserves."""
    s = silver(spark, source_dir)
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return trends.claims_reserve_estimate(s.claims, s.reimbursement, day)


def provider_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median claimed amount per provider and treatment beside that of all providers."""
    return trends.provider_price_comparison(silver(spark, source_dir).claims)


def reference_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every reference between the tables, the rows whose id is missing, unknown, or held
    by one or by several parent rows (which multiply in joins)."""
    s = silver(spark, source_dir)
    tables = {table: s.table(table) for table in BATCH_TABLES}
    return trends.reference_integrity_report(tables | {"customer_stream": _activity_batch(spark, source_dir)})


def customer_activity_and_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity of every customer with a wearable beside the claims they made."""
    s = silver(spark, source_dir)
    return trends.customer_activity_and_claims(_activity_batch(spark, source_dir), s.policies, s.claims)


def customer_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year of first policy, the customers still covered in each later year."""
    return trends.customer_retention_by_cohort(lowercase_columns(_raw(spark, source_dir).policies))


def customer_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods without any cover between a customer's policies."""
    return cover.customer_coverage_gaps(silver(spark, source_dir).policies)


def premium_earned_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies in force and premium earned per plan and month."""
    return billing.premium_earned_by_month(lowercase_columns(_raw(spark, source_dir).policies))


def suspected_double_billing(spark: SparkSession, source_dir: str,
                             max_days: int = billing.DEFAULT_MAX_DAYS) -> DataFrame:
    """Pairs of claims that may bill the same care twice, and what was approved for both."""
    raw = _raw(spark, source_dir)
    return billing.suspected_double_billing(lowercase_columns(raw.claims), lowercase_columns(raw.reimbursement),
                                            max_days)


def claims_outside_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims made on days when the customer had no cover at all."""
    s = silver(spark, source_dir)
    return cover.claims_outside_cover(s.claims, s.policies, s.reimbursement)


def policy_survival_by_plan(spark: SparkSession, source_dir: str,
                            as_of: dt.date | str = cover.DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's policies still running after each number of days."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return cover.policy_survival_by_plan(silver(spark, source_dir).policies, day)


def activity_before_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wearable activity in the 30 days before every claim beside the usual activity."""
    s = silver(spark, source_dir)
    return wearables.activity_before_claims(s.claims, s.policies, _activity_batch(spark, source_dir))


def wear_periods(spark: SparkSession, source_dir: str, max_pause: str = "1 hour") -> DataFrame:
    """The periods in which each customer wore the device without a longer pause."""
    return wearables.wear_periods(_activity_batch(spark, source_dir), max_pause)


def treatment_paths(spark: SparkSession, source_dir: str, min_share: float = 0.1) -> DataFrame:
    """The orders in which customers commonly go through treatments."""
    s = silver(spark, source_dir)
    return paths.treatment_paths(s.claims, s.policies, float(min_share))


def customers_same_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """One person id for the customer ids that belong to the same person."""
    return persons.customers_same_person(silver(spark, source_dir).customers)


def sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policies and premium by agent, plan and start year, with all subtotals."""
    s = silver(spark, source_dir)
    return agent_facts.sales_totals(s.customers, s.policies)


# ------------------------------------------------------------------ insights

def claims_for_agent(spark: SparkSession, source_dir: str,
                     agent_id: str = insights.DEFAULT_AGENT_ID) -> DataFrame:
    """Number and claimed total of the claims on one agent's customers' policies, one row
    per name the agent has; no row when the agent has no claim."""
    s = silver(spark, source_dir)
    return insights.claims_for_agent(s.agents, s.customers, s.policies, s.claims, agent_id)


def premium_by_agent(spark: SparkSession, source_dir: str, order: str = "ASC") -> DataFrame:
    """Every agent with the summed daily premium of their customers' policies (NULL without
    policies), sorted by the total, then agent id."""
    s = silver(spark, source_dir)
    return insights.premium_by_agent(s.agents, s.customers, s.policies, order)


def premium_for_agent(spark: SparkSession, source_dir: str,
                      agent_id: str = insights.DEFAULT_AGENT_ID) -> DataFrame:
    """One agent's row(s) of ``premium_by_agent``; none if the agent is unknown."""
    s = silver(spark, source_dir)
    return insights.premium_for_agent(s.agents, s.customers, s.policies, agent_id)


def customers_per_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows per agent id and name, largest first, then agent id."""
    s = silver(spark, source_dir)
    return insights.customers_per_agent(s.agents, s.customers)


def agent_customer_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names of the agents with the most and the fewest customers (ties by agent id)."""
    s = silver(spark, source_dir)
    return insights.agent_customer_extremes(s.agents, s.customers)


def plan_averages(spark: SparkSession, source_dir: str, precision: int = 2,
                  order: str = "ASC") -> DataFrame:
    """Per sold plan: the plan's daily premium and the policies' coverage, averaged over
    the policies and rounded half up to ``precision`` places."""
    s = silver(spark, source_dir)
    return insights.plan_averages(s.policies, s.plans, precision, order)


def subscribers_per_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct subscribers behind each plan's policies, most first, then plan id."""
    s = silver(spark, source_dir)
    return insights.subscribers_per_plan(s.plans, s.policies, s.customers, s.subscribers)


def subscribers_per_plan_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct subscribers per plan from mergeable HyperLogLog sketches."""
    s = silver(spark, source_dir)
    return insights.subscribers_per_plan_approx(s.plans, s.policies, s.customers, s.subscribers)


def plan_details(spark: SparkSession, source_dir: str,
                 plan_id: str = insights.DEFAULT_PLAN_ID) -> DataFrame:
    """All columns of the plan rows with this id."""
    return insights.plan_details(silver(spark, source_dir).plans, plan_id)


def duration_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean policy duration in days per plan (2 places); unknown plans pool under NULL."""
    s = silver(spark, source_dir)
    return insights.duration_by_plan(s.policies, s.plans)


def duration_for_plan(spark: SparkSession, source_dir: str,
                      plan_id: str = insights.DEFAULT_PLAN_ID) -> DataFrame:
    """Mean policy duration in days for one plan; no row if unknown or unsold."""
    s = silver(spark, source_dir)
    return insights.duration_for_plan(s.policies, s.plans, plan_id)


def total_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sum of all paid amounts, negatives included."""
    return insights.total_payments(silver(spark, source_dir).payments)


def payment_history(spark: SparkSession, source_dir: str,
                    policy_number: str = insights.DEFAULT_POLICY_NUMBER) -> DataFrame:
    # Payments are cleaned row by row, so the key filter can run on the delivered column
    # first, where it reaches the Parquet scan (the cleaned column is an expression).
    """One policy's payments, oldest first, repeats kept."""
    delivered = _raw(spark, source_dir).payments.where(F.col("Policy_Number") == F.lit(policy_number))
    return insights.payment_history(clean_payments(delivered), policy_number)


def payments_by_customer(spark: SparkSession, source_dir: str, order: str = "ASC") -> DataFrame:
    """Total paid on each customer's policies, sorted by the total, then customer id."""
    s = silver(spark, source_dir)
    return insights.payments_by_customer(s.customers, s.policies, s.payments, order)


def payments_for_customer(spark: SparkSession, source_dir: str,
                          customer_id: str = insights.DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Total paid on one customer's policies; no row without a payment."""
    s = silver(spark, source_dir)
    return insights.payments_for_customer(s.customers, s.policies, s.payments, customer_id)


def customers_on_cheapest_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers holding a policy on the cheapest plan actually sold (tied plans
    all count); 0 if none."""
    s = silver(spark, source_dir)
    return insights.customers_on_cheapest_plan(s.policies, s.plans, s.customers)


def preferred_providers(spark: SparkSession, source_dir: str,
                        customer_id: str = insights.DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Providers one customer visited, most visits first (then provider id). Empty when the
    customer's agent is unknown."""
    s = silver(spark, source_dir)
    return insights.preferred_providers(s.customers, s.agents, s.policies, s.claims, s.provider,
                                        customer_id)


def providers_by_policies(spark: SparkSession, source_dir: str, order: str = "DESC",
                          n: int = 5) -> DataFrame:
    """The ``n`` provider names linked to the most (``DESC``) or fewest (``ASC``) distinct
    policies through claims; providers sharing a name merge; 0 allowed."""
    s = silver(spark, source_dir)
    return insights.providers_by_policies(s.provider, s.claims, s.policies, order, n)


def provider_claim_payments(spark: SparkSession, source_dir: str,
                            provider_id: str = insights.DEFAULT_PROVIDER_ID,
                            match_on: str = "claim_number") -> DataFrame:
    """Distinct claims of one provider in all, with a payment and without one."""
    s = silver(spark, source_dir)
    return insights.provider_claim_payments(s.provider, s.claims, s.payments, provider_id, match_on)


def reimbursement_by_customer(spark: SparkSession, source_dir: str, order: str = "ASC") -> DataFrame:
    """Every reimbursed customer with the total approved (2 places), sorted; no limit."""
    s = silver(spark, source_dir)
    return insights.reimbursement_by_customer(s.customers, s.policies, s.claims, s.reimbursement, order)


def reimbursement_for_customer(spark: SparkSession, source_dir: str,
                               customer_id: str = insights.DEFAULT_CUSTOMER_ID) -> DataFrame:
    """Total approved reimbursement for one customer; no row if nothing was reimbursed."""
    s = silver(spark, source_dir)
    return insights.reimbursement_for_customer(s.customers, s.policies, s.claims, s.reimbursement,
                                               customer_id)


def average_reimbursement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean approved amount, zero and negative amounts included."""
    return insights.average_reimbursement(silver(spark, source_dir).reimbursement)


def approved_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reimbursement rows per treatment as written; the NULL treatment shows 0."""
    s = silver(spark, source_dir)
    return insights.approved_by_treatment(s.reimbursement, s.claims)


def approved_for_treatment(spark: SparkSession, source_dir: str,
                           treatment: str = insights.DEFAULT_TREATMENT) -> DataFrame:
    """Reimbursement rows for one treatment; no row when nothing matches."""
    s = silver(spark, source_dir)
    return insights.approved_for_treatment(s.reimbursement, s.claims, treatment)


def subscribers_of_type(spark: SparkSession, source_dir: str,
                        sub_type: str = insights.DEFAULT_SUB_TYPE) -> DataFrame:
    """Subscriber rows of one type; always one row."""
    return insights.subscribers_of_type(silver(spark, source_dir).subscribers, sub_type)


def claims_by_treatment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claim rows per treatment as written (NULL a group)."""
    return insights.claims_by_treatment(silver(spark, source_dir).claims)


def claims_for_treatment(spark: SparkSession, source_dir: str,
                         treatment: str = insights.DEFAULT_TREATMENT) -> DataFrame:
    """Claim rows for one treatment; no row when nothing matches."""
    return insights.claims_for_treatment(silver(spark, source_dir).claims, treatment)


def average_claim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean claimed amount, zero and negative amounts included."""
    return insights.average_claim(silver(spark, source_dir).claims)


def fully_paid_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percentage of paying policy numbers whose payments reach their due amount."""
    s = silver(spark, source_dir)
    return insights.fully_paid_percentage(s.payments, s.policies)


def rejections_for_reason(spark: SparkSession, source_dir: str,
                          reason: str = insights.DEFAULT_REASON) -> DataFrame:
    """Rejection rows with one reason; no row when nothing matches."""
    return insights.rejections_for_reason(silver(spark, source_dir).rejected_claims, reason)


def parameter_choices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value each dashboard parameter can take: distinct non-NULL values drawn from
    the data, plus the fixed treatment and sort-order choices."""
    # Repeated rows add no value, so the delivered columns are read as they are.
    raw = _raw(spark, source_dir)
    s = SilverTables(lambda name: lowercase_columns(raw.table(name)))
    return insights.parameter_choices(spark, s.agents, s.plans, s.policies, s.customers,
                                      s.provider, s.subscribers, s.rejected_claims)


# ------------------------------------------------------------------ profiling (delivered tables)

def profile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and whether they agree."""
    raw = _raw(spark, source_dir)
    return profiling.profile_row_counts({t: raw.table(t) for t in BATCH_TABLES})


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rows delivered more than once, with their number of copies."""
    return profiling.profile_duplicates(_raw(spark, source_dir).policies)


def profile_missing_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and column: cells that are NULL or equal one of the missing tokens exactly
    (``''``, ``na``, ``n/a``, ``N/A``, ``NA``, ``?``; plus per-table extras). Non-text
    cells count only when NULL."""
    raw = _raw(spark, source_dir)
    tables = {t: raw.table(t) for t in BATCH_TABLES if t != "plans"}
    return profiling.profile_missing_counts(tables, {"subscribers": ("-",)})


def profile_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values (as text, NULL included) of the chosen columns of each table."""
    raw = _raw(spark, source_dir)
    return profiling.profile_unique_values({
        "plans": (raw.plans, None),
        "customers": (raw.customers, None),
        "claims": (raw.claims, ["Treatment"]),
        "rejected_claims": (raw.rejected_claims, ["Reason"]),
    })


def _email_columns(spark: SparkSession, source_dir: str):
    raw = _raw(spark, source_dir)
    return {"customers": (raw.customers, "Customers_Email"), "agents": (raw.agents, "Agent_Email")}


def profile_email_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct email domains per table, ``Invalid Email`` marking unusable addresses."""
    return profiling.profile_email_domains(_email_columns(spark, source_dir))


def profile_invalid_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every address (NULL included) without a domain, repeats kept."""
    return profiling.profile_invalid_emails(_email_columns(spark, source_dir))


def profile_invalid_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per input row and checked date column whose date is NULL: ``table_name``,
    ``record_id`` (the row's first column), ``column_name``."""
    raw = _raw(spark, source_dir)
    return profiling.profile_invalid_dates({
        "customers": (raw.customers, ["Birthdate"]),
        "policies": (raw.policies, ["Policy_Start_Date", "Policy_End_Date"]),
        "reimbursement": (raw.reimbursement, ["Reimbursement_Date"]),
        "rejected_claims": (raw.rejected_claims, ["Rejection_Date"]),
        "claims": (raw.claims, ["Claim_Date"]),
    })


def profile_missing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows holding a cell written as a missing-value word (``null``, ``n/a``, ``na``,
    ``?`` after trimming white space and lowercasing). Real NULLs do not count."""
    raw = _raw(spark, source_dir)
    return profiling.profile_missing_rows({t: raw.table(t) for t in BATCH_TABLES})


def profile_bad_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose ``column`` is not ``length`` characters long; NULL is not returned."""
    return profiling.profile_bad_lengths(_raw(spark, source_dir).provider, "Phone", 10)


def profile_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a negative amount: ``table_name``, ``claim_number``, ``amount``."""
    raw = _raw(spark, source_dir)
    return profiling.profile_negatives({
        "reimbursement": (raw.reimbursement, "Claim_Number", "Amount_Approved"),
        "claims": (raw.claims, "Claim_Number", "Amount_Claimed"),
    })


def profile_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per character length of ``column`` (NULL a group), ascending."""
    return profiling.profile_length_histogram(_raw(spark, source_dir).agents, "Phone")


# ------------------------------------------------------------------ zip deliveries

def _land_archives(store: TableStore, listing: DataFrame) -> DataFrame:
    """Land the archives that are new or changed since the stored manifest; the new manifest.

    Storing it is what lands the files."""
    landing = f"{store.root.rstrip('/')}/landing"
    if store.exists("landing_manifest"):
        previous = store.table("landing_manifest")
        fresh = archives.unpack_archives(archives.unlanded(listing, previous), landing)
        manifest = archives.still_delivered(previous, listing).unionByName(fresh)
    else:
        manifest = archives.unpack_archives(listing, landing)
    return store.save(manifest, "landing_manifest", "bronze",
                      "Members unpacked from delivered archives, and archives that could not be read")


def ingest_archives(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Unpack every delivered zip archive into the landing area; the files landed.

    The manifest (landed files, and unreadable archives and members with their errors) is
    stored as bronze ``landing_manifest``. A rerun lands only archives that are new or changed."""
    store = store_for(spark, source_dir, database, "ingest_archives")
    return archives.landed_files(_land_archives(store, _raw(spark, source_dir).table("landing_archives")))


def landed_exports_bronze(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Unpack the delivered archives and store their CSV exports as bronze text tables;
    the row count of each bronze table built."""
    store = store_for(spark, source_dir, database, "landed_exports_bronze")
    manifest = _land_archives(store, _raw(spark, source_dir).table("landing_archives"))
    return refresh.load_bronze_from_landing(store, manifest)


def archive_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """The whole batch flow from zipped CSV exports: landing, bronze, silver and gold; rows and
    filled cells of all 23 stored tables."""
    store = store_for(spark, source_dir, database, "archive_refresh")
    manifest = _land_archives(store, _raw(spark, source_dir).table("export_archives"))
    return refresh.refresh_all(store, lambda table: refresh.typed_table(manifest, table), cells=True)


def incremental_silver_load(spark: SparkSession, source_dir: str,
                            database: str | None = None) -> DataFrame:
    """Add newly delivered archives to the silver tables; what every delivery changed."""
    store = store_for(spark, source_dir, database, "incremental_silver_load")
    return SilverLoads(store).take_in(_raw(spark, source_dir).table("export_archives"))


# Subscription types and the care their subscribers' customers claim for.
CARE_BY_SUBSCRIPTION = """
SELECT s.sub_type, c.treatment, count(DISTINCT c.claim_number) AS claims,
       count(DISTINCT h.customer_id) AS customers
FROM claims_clean c
JOIN (SELECT DISTINCT policy_number, customer_id FROM policies_clean) p USING (policy_number)
JOIN (SELECT DISTINCT customer_id, sub_id FROM customers_clean) h ON h.customer_id = p.customer_id
JOIN (SELECT DISTINCT sub_id, sub_type FROM subscribers_clean) s ON s.sub_id = h.sub_id
GROUP BY s.sub_type, c.treatment"""


def silver_sql(spark: SparkSession, source_dir: str, statement: str = CARE_BY_SUBSCRIPTION,
               database: str | None = None) -> DataFrame:
    """The answer to one SQL statement over the ten silver tables (``claims_clean`` and so on),
    which are stored first where their delivery has changed. The views live in a session of
    their own, so statements running side by side never see each other's tables."""
    store = store_for(spark, source_dir, database, "silver_sql")
    refresh.update_silver(store, _raw(spark, source_dir))
    names = [refresh.silver_name(table) for table in BATCH_TABLES]
    session = spark.newSession()
    register_views(TableStore(session, store.database, store.root), names)
    return session.sql(statement)


# ------------------------------------------------------------------ activity stream

def _activity_source(source_dir: str) -> str:
    return activity.as_stream_path(os.path.join(source_dir, "customer_stream.parquet"))


def _stream_checkpoints(spark: SparkSession, store: TableStore, name: str) -> str:
    return activity.stream_checkpoint_dir(spark, store, name)


def activity_stream_bronze(spark: SparkSession, source_dir: str,
                           database: str | None = None) -> DataFrame:
    """Append newly arrived activity files to bronze ``customer_stream_raw``; the table."""
    store = store_for(spark, source_dir, database, "activity_stream_bronze")
    activity.ingest_bronze(spark, _activity_source(source_dir), store,
                           _stream_checkpoints(spark, store, "activity"))
    return store.table(activity.BRONZE_TABLE)


def activity_stream_ingest(spark: SparkSession, source_dir: str,
                           database: str | None = None) -> DataFrame:
    """Stream activity files through bronze into silver ``customer_stream_clean``."""
    store = store_for(spark, source_dir, database, "activity_stream_ingest")
    checkpoints = _stream_checkpoints(spark, store, "activity")
    activity.ingest_bronze(spark, _activity_source(source_dir), store, checkpoints)
    activity.ingest_silver(spark, store, checkpoints)
    return store.table(activity.SILVER_TABLE)


def activity_rollups_refresh(spark: SparkSession, source_dir: str,
                             database: str | None = None) -> DataFrame:
    """Bring the silver activity table up to date and store both rollups as gold."""
    store = store_for(spark, source_dir, database, "activity_rollups_refresh")
    activity_stream_ingest(spark, source_dir, store.database)
    silver_activity = store.table(activity.SILVER_TABLE)
    store.save(activity.daily_rollup(silver_activity), activity.DAILY_TABLE, "gold",
               "Per customer and UTC day: mean heart rate, total steps and calories")
    store.save(activity.weekly_rollup(silver_activity), activity.WEEKLY_TABLE, "gold",
               "Per customer and Monday-start week: mean heart rate, total steps and calories")
    return store.row_counts([activity.DAILY_TABLE, activity.WEEKLY_TABLE])


def activity_deduplicated(spark: SparkSession, source_dir: str, repeat_window: str = "1 hour",
                          database: str | None = None) -> DataFrame:
    """Append new activity readings to a silver table in which redelivered ones count once."""
    store = store_for(spark, source_dir, database, "activity_deduplicated")
    return readings.run_deduplication(
        spark, _activity_source(source_dir), store.location("activity_deduplicated"),
        _stream_checkpoints(spark, store, "activity_deduplicated"), repeat_window)


def heart_rate_alerts(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Alerts for heart rates far above the wearer's own usual level, each stored once."""
    store = store_for(spark, source_dir, database, "heart_rate_alerts")
    return readings.run_heart_rate_alerts(
        spark, _activity_source(source_dir), store.location("heart_rate_alerts"),
        _stream_checkpoints(spark, store, "heart_rate_alerts"))


def _activity_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.clean_activity(_raw(spark, source_dir).table("customer_stream"))


def customer_stream_daily_agg_facts(spark: SparkSession, source_dir: str,
                                    database: str | None = None) -> DataFrame:
    """Store gold daily activity per customer over every reading; the stored rows."""
    store = store_for(spark, source_dir, database, "customer_stream_daily_agg_facts")
    return store.save(activity.daily_rollup(_activity_batch(spark, source_dir)), activity.DAILY_TABLE,
                      "gold", "Per customer and UTC day: mean heart rate, total steps and calories")


def customer_stream_weekly_agg_facts(spark: SparkSession, source_dir: str,
                                     database: str | None = None) -> DataFrame:
    """Store gold weekly activity per customer over every reading; the stored rows."""
    store = store_for(spark, source_dir, database, "customer_stream_weekly_agg_facts")
    return store.save(activity.weekly_rollup(_activity_batch(spark, source_dir)), activity.WEEKLY_TABLE,
                      "gold", "Per customer and Monday-start week: mean heart rate, total steps and calories")


def activity_daily_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily activity per customer over every reading, keeping the UTC day (``date``)."""
    return activity.daily_rollup(_activity_batch(spark, source_dir), keep_period=True)


def activity_weekly_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly activity per customer over every reading, keeping the Monday the week
    starts on (``week_start_date``)."""
    return activity.weekly_rollup(_activity_batch(spark, source_dir), keep_period=True)


def activity_daily_watermarked(spark: SparkSession, source_dir: str,
                               database: str | None = None) -> DataFrame:
    """Incremental daily rollup over the activity stream, ten minutes' lateness allowed."""
    store = store_for(spark, source_dir, database, "activity_daily_watermarked")
    return activity.run_watermarked_rollup(
        spark, _activity_source(source_dir), store, "activity_daily_watermarked",
        _stream_checkpoints(spark, store, f"activity_daily_watermarked-v{activity.ROLLUP_STATE_LAYOUT}"), "day")


def activity_weekly_watermarked(spark: SparkSession, source_dir: str,
                                database: str | None = None) -> DataFrame:
    """Incremental weekly rollup over the activity stream, ten minutes' lateness allowed."""
    store = store_for(spark, source_dir, database, "activity_weekly_watermarked")
    return activity.run_watermarked_rollup(
        spark, _activity_source(source_dir), store, "activity_weekly_watermarked",
        _stream_checkpoints(spark, store, f"activity_weekly_watermarked-v{activity.ROLLUP_STATE_LAYOUT}"), "week")
