"""Groups of ids that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.streaming.activity import ensure_checkpoint_dir


def connected_ids(links: DataFrame) -> DataFrame:
    """``id`` and ``least`` (the smallest id it is joined with) for every id with a link.

    ``links`` has the columns ``a`` and ``b``. Every id points to the smallest id known so far,
    and hands it to its neighbours, until nothing changes. Ids that point to an id take over
    what that one points to, so long chains need few rounds. Each round is checkpointed."""
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct().checkpoint()
    known = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("a"), F.min("b")).alias("least")).checkpoint()
    while True:
        offered = (both.join(known, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "least")
                   .union(known.join(known.select(F.col("id").alias("next"), F.col("least").alias("further")),
                                     F.col("least") == F.col("next")).select("id", F.col("further").alias("least")))
                   .groupBy("id").agg(F.min("least").alias("offer")))
        better = known.join(offered, "id").select(
            "id", F.least("least", "offer").alias("least"), (F.col("offer") < F.col("least")).alias("changed")).checkpoint()
        known = better.drop("changed")
        if better.filter("changed").isEmpty():
            return known
