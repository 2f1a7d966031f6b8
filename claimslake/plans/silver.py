"""Silver layer: cleaned batch tables.

Every recipe lowercases the column names. All tables but payments then keep one of each
group of exactly repeated rows; payments keeps its repeats because they are real double
postings. Payments also nulls the ``?`` sentinel and reads the amount as money, and
subscribers nulls a ``-`` mail and standardises phones *before* deduplicating, so two
deliveries that differ only in phone punctuation become one row.

Rows that share a key but differ elsewhere all stay, and no row is dropped for failing
a quality rule. Columns the recipes do not know pass through unchanged.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.functions.columns import lowercase_columns, nullify_sentinels
from claimslake.functions.money import to_money
from claimslake.functions.text import standardize_phone
from claimslake.operators.dedup import drop_duplicate_rows
from claimslake.sources.tables import RawTables

# Declared silver types of the known columns (lowercased names).
SILVER_TYPES: dict[str, dict[str, str]] = {
    "agents": {"agent_id": "string", "name": "string", "agent_email": "string", "phone": "string"},
    "subscribers": {"sub_id": "string", "name": "string", "sub_type": "string", "mail": "string",
                    "phone": "string"},
    "customers": {"customer_id": "string", "customer_name": "string", "agent_id": "string",
                  "sub_id": "string", "sex": "string", "birthdate": "date",
                  "family_members": "int", "customers_email": "string", "phone": "string"},
    "plans": {"plan_id": "string", "inpatient_care": "string", "outpatient_care": "string",
              "prescription_drugs": "string", "mental_health_care": "string",
              "dental_care": "string", "vision_care": "string", "deductible": "decimal(18,2)",
              "coinsurance": "double", "out_of_pocket_maximum": "decimal(18,2)",
              "daily_premium": "decimal(18,2)", "payment_type": "string"},
    "policies": {"policy_number": "string", "customer_id": "string", "plan_id": "string",
                 "policy_start_date": "date", "policy_end_date": "date",
                 "daily_premium": "decimal(18,2)", "insurance_coverage": "decimal(18,2)"},
    "payments": {"payment_id": "string", "policy_number": "string", "transaction_date": "date",
                 "paid_amount": "decimal(18,2)"},
    "provider": {"provider_id": "string", "provider_name": "string", "phone": "string"},
    "claims": {"claim_number": "string", "policy_number": "string", "provider_id": "string",
               "claim_date": "date", "treatment": "string", "amount_claimed": "decimal(18,2)"},
    "reimbursement": {"claim_number": "string", "reimbursement_date": "date",
                      "amount_approved": "decimal(18,2)"},
    "rejected_claims": {"rejection_id": "string", "claim_number": "string",
                        "rejection_date": "date", "reason": "string"},
}

# Partition column of each stored silver table (payments is deliberately unpartitioned:
# one folder per distinct amount would be millions of tiny folders).
SILVER_PARTITIONS: dict[str, tuple[str, ...]] = {
    "customers": ("agent_id",),
    "plans": ("payment_type",),
    "policies": ("plan_id",),
    "subscribers": ("sub_type",),
    "rejected_claims": ("reason",),
    "claims": ("provider_id",),
}

SILVER_COMMENTS: dict[str, str] = {
    "agents": "Agents with exact repeated rows removed",
    "subscribers": "Subscribers with dash mail nulled and phones standardized, then deduplicated",
    "customers": "Customers with exact repeated rows removed",
    "plans": "Insurance plans with exact repeated rows removed",
    "policies": "Policies with exact repeated rows removed",
    "payments": "Payments with ? nulled and amounts typed as money; repeats kept",
    "provider": "Providers with exact repeated rows removed",
    "claims": "Claims with exact repeated rows removed",
    "reimbursement": "Reimbursements with exact repeated rows removed",
    "rejected_claims": "Rejected claims with exact repeated rows removed",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast known columns to their declared silver types where they differ.

    Parquet deliveries already carry these types, so this is usually a no-op; text
    deliveries (CSV) get typed here, with unreadable values becoming NULL.
    """
    declared = SILVER_TYPES[table]
    current = dict(df.dtypes)
    casts = {c: F.col(c).try_cast(t) for c, t in declared.items()
             if c in current and current[c] != t}
    return df.withColumns(casts) if casts else df


def _dedup_recipe(table: str):
    def recipe(raw: DataFrame) -> DataFrame:
        return drop_duplicate_rows(conform(lowercase_columns(raw), table))
    recipe.__name__ = f"clean_{table}"
    recipe.__doc__ = f"Silver {table}: lowercased names, exact repeated rows removed."
    return recipe


clean_agents = _dedup_recipe("agents")
clean_customers = _dedup_recipe("customers")
clean_plans = _dedup_recipe("plans")
clean_policies = _dedup_recipe("policies")
clean_provider = _dedup_recipe("provider")
clean_claims = _dedup_recipe("claims")
clean_reimbursement = _dedup_recipe("reimbursement")
clean_rejected_claims = _dedup_recipe("rejected_claims")


def clean_payments(raw: DataFrame) -> DataFrame:
    """Silver payments: lowercased names, ``?`` nulled in every text column, the amount
    read as a 2-place decimal (non-numbers become NULL). Every row is kept."""
    df = nullify_sentinels(lowercase_columns(raw), "?")
    if "paid_amount" in df.columns:
        df = df.withColumn("paid_amount", to_money("paid_amount"))
    return conform(df, "payments")


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """Silver subscribers: lowercased names, ``-`` mail nulled, phones standardised,
    then exact repeated rows removed."""
    df = lowercase_columns(raw)
    df = nullify_sentinels(df, "-", ["mail"])
    df = df.withColumn("phone", standardize_phone("phone"))
    return drop_duplicate_rows(conform(df, "subscribers"))


RECIPES = {
    "agents": clean_agents,
    "subscribers": clean_subscribers,
    "customers": clean_customers,
    "plans": clean_plans,
    "policies": clean_policies,
    "payments": clean_payments,
    "provider": clean_provider,
    "claims": clean_claims,
    "reimbursement": clean_reimbursement,
    "rejected_claims": clean_rejected_claims,
}


class SilverTables:
    """Lazy access to the ten silver tables.

    Built from delivered tables (``from_raw``) the recipes run inside each query's plan;
    built from a store (``from_store``) the stored silver tables are read. Each table is
    a single DataFrame object per instance, so a query that uses it twice gets identical
    sub-plans and Spark reuses the shuffle instead of cleaning twice.
    """

    def __init__(self, loader):
        self._loader = loader

    @classmethod
    def from_raw(cls, raw: RawTables) -> SilverTables:
        return cls(lambda name: RECIPES[name](raw.table(name)))

    @classmethod
    def from_store(cls, store) -> SilverTables:
        return cls(lambda name: store.table(f"{name}_clean"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def agents(self) -> DataFrame:
        return self._loader("agents")

    @cached_property
    def subscribers(self) -> DataFrame:
        return self._loader("subscribers")

    @cached_property
    def customers(self) -> DataFrame:
        return self._loader("customers")

    @cached_property
    def plans(self) -> DataFrame:
        return self._loader("plans")

    @cached_property
    def policies(self) -> DataFrame:
        return self._loader("policies")

    @cached_property
    def payments(self) -> DataFrame:
        return self._loader("payments")

    @cached_property
    def provider(self) -> DataFrame:
        return self._loader("provider")

    @cached_property
    def claims(self) -> DataFrame:
        return self._loader("claims")

    @cached_property
    def reimbursement(self) -> DataFrame:
        return self._loader("reimbursement")

    @cached_property
    def rejected_claims(self) -> DataFrame:
        return self._loader("rejected_claims")

