"""Silver tables that grow with every delivery instead of being rebuilt.

Newly delivered archives are taken in as one load. A load writes only the silver rows that no
earlier one holds, each to a folder of its own, and counts once its report is complete: a
stopped load leaves nothing that readers see, and the next run takes its archives in again.
Files of earlier loads are never touched.

A load's folder holds ``archives`` (what was unpacked, with errors), one folder per table that
it adds rows to, and ``report``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.plans.refresh import EXPORT_FILES, each_table, typed_table
from claimslake.plans.silver import RECIPES, SILVER_TYPES, SilverTables
from claimslake.session import matching_paths
from claimslake.sources import archives
from claimslake.sources.catalog import TableStore

#: Tables whose exact repeats are real rows.
KEEPS_REPEATS = ("payments",)
REPORT = "path string, table_name string, rows_delivered bigint, rows_added bigint"
SEEN = "path string, member string, error string"


class SilverLoads:
    """The loads of one store."""

    def __init__(self, store: TableStore):
        self.store, self.spark = store, store.spark
        self.root = f"{store.root.rstrip('/')}/silver_loads"

    def _parts(self, name: str) -> list[str]:
        """The folders ``name`` of all complete loads."""
        complete = {path.rsplit("/", 2)[0] for path in matching_paths(self.spark, f"{self.root}/*/report/_SUCCESS")}
        found = (path.rsplit("/", 1)[0] for path in matching_paths(self.spark, f"{self.root}/*/{name}/_SUCCESS"))
        return [path for path in found if path.rsplit("/", 1)[0] in complete]

    def _read(self, name: str, schema: str) -> DataFrame:
        parts = self._parts(name)
        return (self.spark.read.schema(schema).parquet(*parts) if parts
                else self.spark.createDataFrame([], schema))

    def table(self, table: str) -> DataFrame:
        """The silver rows of one batch table over all loads."""
        return self._read(table, ", ".join(f"{name} {kind}" for name, kind in SILVER_TYPES[table].items()))

    def silver(self) -> SilverTables:
        """The ten silver tables, as reports and insights take them."""
        return SilverTables(self.table)

    def report(self) -> DataFrame:
        """Per archive and table that it has an export of: rows delivered and rows added."""
        return self._read("report", REPORT)

    def unreadable(self) -> DataFrame:
        """Archives and members that could not be read, with the reason."""
        return self._read("archives", SEEN).filter("error IS NOT NULL")

    def take_in(self, listing: DataFrame) -> DataFrame:
        """Add the archives of a binary-file listing whose path is new; the whole report.

        Archives count in the order of their modification time, then path: a row that several
        of them hold is added by the first."""
        new = listing.join(self._read("archives", SEEN).select("path").distinct(), "path", "left_anti")
        if new.isEmpty():
            return self.report()
        load = f"{self.root}/{uuid.uuid4().hex}"
        manifest = archives.unpack_archives(new, f"{self.store.root.rstrip('/')}/landing")
        # An archive without members is taken in as well.
        (new.select("path", "modificationTime").join(manifest, F.col("path") == F.col("archive"), "left")
         .write.parquet(f"{load}/archives"))
        manifest = self.spark.read.parquet(f"{load}/archives")
        delivered = {row.table for row in self._exports(manifest).select("table").distinct().collect()}
        reports = each_table(sorted(delivered), lambda table: self._add(table, manifest, load))
        if reports:
            report = reduce(DataFrame.unionByName, reports)
        else:
            report = self.spark.createDataFrame([], REPORT)
        report.write.parquet(f"{load}/report")
        return self.report()

    @staticmethod
    def _exports(manifest: DataFrame) -> DataFrame:
        """``path`` and ``table`` of every readable export."""
        return reduce(DataFrame.union, (
            archives.exports_of(manifest, file).select("path", F.lit(table).alias("table")).distinct()
            for table, file in EXPORT_FILES.items()))

    def _add(self, table: str, manifest: DataFrame, load: str) -> DataFrame:
        """Write the rows of one table that are new; their report."""
        typed = typed_table(manifest, table, with_archive=True)
        typed.write.parquet(f"{load}/{table}_delivered")
        typed = self.spark.read.parquet(f"{load}/{table}_delivered")
        cleaned, columns = RECIPES[table](typed), list(SILVER_TYPES[table])
        if table not in KEEPS_REPEATS:
            order = manifest.select(F.col("path").alias("archive"), "modificationTime").distinct()
            first = F.min(F.struct("modificationTime", "archive"))
            cleaned = (cleaned.join(order, "archive").groupBy(*columns).agg(first.alias("first"))
                       .select(*columns, F.col("first.archive").alias("archive")))
            stored = self.table(table)

            def equal(one: DataFrame, two: DataFrame):
                return reduce(lambda a, b: a & b, (one[name].eqNullSafe(two[name]) for name in columns))

            # The stored rows are searched for the delivered ones, which are few and can be
            # broadcast, not the other way round.
            known = stored.join(cleaned, equal(stored, cleaned), "left_semi").distinct()
            cleaned = cleaned.join(known, equal(cleaned, known), "left_anti")
        cleaned.select(*columns, "archive").write.parquet(f"{load}/{table}")
        added = (self.spark.read.parquet(f"{load}/{table}").groupBy("archive")
                 .agg(F.count("*").alias("rows_added")))
        counts = typed.groupBy("archive").agg(F.count("*").alias("rows_delivered")).join(added, "archive", "left")
        return (self._exports(manifest).filter(F.col("table") == table)
                .join(counts, F.col("path") == F.col("archive"), "left")
                .select("path", F.lit(f"{table}_clean").alias("table_name"),
                        F.coalesce("rows_delivered", F.lit(0)).alias("rows_delivered"),
                        F.coalesce("rows_added", F.lit(0)).alias("rows_added")))
