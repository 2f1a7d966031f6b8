"""The orders in which customers go through treatments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def treatment_paths(claims: DataFrame, policies: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Paths of one to three treatments that at least ``min_share`` of all customers with a
    claim follow, each treatment on a later day than the one before.

    Other claims may lie between, and a treatment may repeat. Treatments are taken as written.
    A longer path is looked for only where its shorter ones are common enough, among the first
    days on which each customer can have reached them. A customer's days with a treatment stay
    together in one row, so that a path takes a row per customer and not one per day."""
    holders = policies.filter("customer_id IS NOT NULL").select("policy_number", "customer_id").distinct()
    visits = (claims.filter("claim_date IS NOT NULL AND treatment IS NOT NULL")
              .select("policy_number", "treatment", "claim_date").distinct()
              .join(holders, "policy_number").select("customer_id", "treatment", "claim_date").distinct()
              .groupBy("customer_id", "treatment").agg(F.collect_list("claim_date").alias("days"))
              .withColumn("last_day", F.array_max("days")))
    everyone = visits.agg(F.count_distinct("customer_id")).scalar()

    def common(reached: DataFrame, steps: list[str]) -> DataFrame:
        return (reached.groupBy(*steps).agg(F.count("*").alias("customers"))
                .withColumn("share", F.col("customers") / everyone).filter(F.col("share") >= min_share))

    def few(paths: DataFrame) -> DataFrame:
        # Common paths are few; joining on them by a shuffle would gather a treatment in one task.
        return F.broadcast(paths) if min_share > 0 else paths

    # The first day on which a customer completes a path decides what can follow.
    reached = visits.select("customer_id", F.col("treatment").alias("treatment_1"), F.array_min("days").alias("since"))
    found = common(reached, ["treatment_1"])
    result = found
    later = visits.join(few(found.select(F.col("treatment_1").alias("treatment"))), "treatment")
    for length in (2, 3):
        steps = [f"treatment_{place}" for place in range(1, length + 1)]
        next_day = F.array_min(F.filter("days", lambda day: day > F.col("since")))
        reached = (reached.join(few(found.select(*steps[:-1])), steps[:-1]).join(later, "customer_id")
                   .filter("last_day > since").withColumnRenamed("treatment", steps[-1])
                   .select("customer_id", *steps, next_day.alias("since")))
        found = common(reached, steps)
        result = result.unionByName(found, allowMissingColumns=True)
    return result.select("treatment_1", "treatment_2", "treatment_3", "customers", "share")
