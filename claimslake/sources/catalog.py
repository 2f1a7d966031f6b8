"""Storing tables: one database in the session catalog, Parquet files under a lake root.

Every stored table carries a comment and a ``quality`` property naming its layer
(``bronze``, ``silver`` or ``gold``). Each write goes to a new folder, and the table is
switched to it once it is complete: a write that stops part way leaves the old rows, and a
rerun never appends twice. Partitioned tables are written through
a rebalancing shuffle on the partition columns, so a hot value (one provider with a
third of all claims) is split into several evenly sized files instead of one huge task.
Columns with few values get a folder per value; the values of others share a fixed number of
folders, as writing and listing a folder each would take longer than the rows themselves.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimslake.session import delete_path, warehouse_dir

LAYERS = ("bronze", "silver", "gold")

# Folders written by this process, per table location. The newest two stay, as results that
# were returned earlier may still be read from the one before; older ones are removed.
# Folders of earlier runs are never touched.
_WRITTEN: dict[str, list[str]] = {}
KEPT_VERSIONS = 2

FOLDER_SUFFIX = "_partition"
GROUP_SUFFIX = f"{FOLDER_SUFFIX}_group"
#: Folders shared by the values of a column that has too many for a folder each.
VALUE_GROUPS = 200


def _literal(text: str) -> str:
    """A text as a SQL literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _folder_column(column: str, taken: Sequence[str], suffix: str = FOLDER_SUFFIX) -> str:
    """Name of the copy of a partition column that names the folders."""
    name = column + suffix
    while name in taken:
        name += "_"
    return name


def _folder_value(column: str) -> Column:
    """A partition value as its folder's name holds it.

    An empty text and NULL would share a folder, so texts of underscores alone, the empty one
    among them, get one more underscore."""
    text = F.col(column).cast("string")
    return F.when(text.rlike("^_*$"), F.concat(text, F.lit("_"))).otherwise(text)


def _from_folders(stored: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """Take partition columns (values of ``folders``) from the folders' names (its keys).

    Only texts are: other types might not come back from a name exactly as they were, and
    folders shared by several values don't tell them."""
    types = dict(stored.dtypes)
    values = {column: F.when(F.col(folder).rlike("^_+$"), F.expr(f"substring(`{folder}`, 2)"))
              .otherwise(F.col(folder))
              for folder, column in folders.items()
              if types[column] == "string" and not folder.startswith(column + GROUP_SUFFIX)}
    return stored.withColumns(values).drop(*folders)


class TableStore:
    """A database of layered tables.

    ``root`` is where the files live; it defaults to a folder in the warehouse.
    """

    def __init__(self, spark: SparkSession, database: str = "insurance", root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = root or os.path.join(warehouse_dir(spark), f"{database}_lake")
        # Rows of the versions that this store wrote, by the name of the version's folder.
        self._rows_written: dict[str, int] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def save(self, df: DataFrame, name: str, layer: str, comment: str,
             partition_by: Sequence[str] = (), group_by: Sequence[str] = ()) -> DataFrame:
        """Replace table ``name`` with the rows of ``df`` and return the stored table.

        The returned DataFrame reads the version just written, with ``df``'s columns; a
        later write does not change it. ``partition_by`` columns name the folders through a
        copy, ``<column>_partition``; ``table`` reads them from there, so that a filter on
        such a column opens the matching folders only. The values of ``group_by`` columns share
        ``VALUE_GROUPS`` folders, ``<column>_partition_group``, each value in one of them; files
        are sorted by these columns, so that a filter skips what cannot match.
        """
        if layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {layer!r}")
        folders = {_folder_column(column, df.columns): column for column in partition_by}
        groups = {_folder_column(column, df.columns, GROUP_SUFFIX): column for column in group_by}
        to_write = df.withColumns(
            {copy: _folder_value(column) for copy, column in folders.items()}
            | {copy: F.pmod(F.xxhash64(column), F.lit(VALUE_GROUPS)).cast("int") for copy, column in groups.items()})
        folders |= groups
        version = os.path.join(self.location(name), uuid.uuid4().hex)
        # Counted after the last shuffle: a repeated task before it would count its rows again.
        counted, count = Observation(), F.count(F.lit(1)).alias("row_count")
        if folders:
            spread = to_write.hint("rebalance", *folders).observe(counted, count)
            if groups:
                spread = spread.sortWithinPartitions(*folders, *group_by)
            spread.write.partitionBy(*folders).parquet(version)
        else:
            to_write.observe(counted, count).write.parquet(version)
        self._rows_written[os.path.basename(version)] = counted.get["row_count"]
        self._switch(name, version, to_write.schema, list(folders), layer, comment)
        return _from_folders(self.spark.read.schema(to_write.schema).parquet(version), folders)

    def _switch(self, name: str, version: str, schema: StructType, folders: Sequence[str],
                layer: str, comment: str) -> None:
        """Point the table at a complete version and drop versions nobody reads any more.

        A table with the same columns, layer and comment as before changes its location in one
        statement, so there is no moment without it. Otherwise it is created anew.
        """
        table = self.qualified(name)
        columns = ", ".join(f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
                            for field in schema)
        partitioning = f"PARTITIONED BY ({', '.join(f'`{folder}`' for folder in folders)})" if folders else ""
        definition = f"({columns}) USING parquet {partitioning} COMMENT {_literal(comment)}"
        made_as = hashlib.sha256(f"{layer} {definition}".encode()).hexdigest()
        if self.exists(name) and self.properties(name).get("definition") == made_as:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(version)}")
        else:
            # Partitions that the catalog lists would keep their old folders when the table's
            # location changes; those found in the folders follow it.
            session = self.spark.newSession()
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # this session forgets the old files, too
            session.sql(f"CREATE TABLE {table} {definition} LOCATION {_literal(version)} "
                        f"TBLPROPERTIES ('quality' = '{layer}', 'definition' = '{made_as}')")
            if not folders:  # refreshing lists all folders, twice
                self.spark.catalog.refreshTable(table)
        written = _WRITTEN.setdefault(self.location(name), [])
        written.append(version)
        while len(written) > KEPT_VERSIONS:
            delete_path(self.spark, written.pop(0))

    def table(self, name: str) -> DataFrame:
        """A stored table as it was saved, without the copies that name its partition folders."""
        columns = self.spark.catalog.listColumns(f"{self.database}.{name}")
        folders = [column.name for column in columns if column.isPartition and FOLDER_SUFFIX in column.name]
        if not folders:
            self.spark.catalog.refreshTable(self.qualified(name))
            return self.spark.table(self.qualified(name))
        # Refreshing a table lists its folders three times, which takes long where they are many.
        schema = ", ".join(f"`{column.name.replace('`', '``')}` {column.dataType}" for column in columns)
        return _from_folders(self.spark.read.schema(schema).parquet(self.version(name)),
                             {folder: folder[:folder.rindex(FOLDER_SUFFIX)] for folder in folders})

    def version(self, name: str) -> str:
        """The folder that holds the current rows of a stored table."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.where("col_name = 'Location'").select("data_type").collect()[-1][0]

    def properties(self, name: str) -> dict[str, str]:
        """The properties of a stored table."""
        return {row.key: row.value
                for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def set_properties(self, name: str, properties: Mapping[str, object]) -> None:
        """Add properties to a stored table or replace them."""
        pairs = ", ".join(f"{_literal(key)} = {_literal(str(value))}" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({pairs})")

    def layer_of(self, name: str) -> str | None:
        return self.properties(name).get("quality")

    def row_counts(self, names: Sequence[str], cells: bool = False) -> DataFrame:
        """One row per stored table: ``table_name``, ``row_count`` and, if asked for,
        ``filled_cells`` (cells that are not NULL).

        Rows that this store wrote were counted on the way; tables that have since been replaced
        by others, and cells, are counted by reading them."""
        parts = []
        for name in names:
            written = None if cells else self._rows_written.get(os.path.basename(self.version(name)))
            if written is not None:
                parts.append(self.spark.sql(f"SELECT {_literal(name)} AS table_name, {written}L AS row_count"))
                continue
            table = self.table(name)
            filled = sum((F.count(column) for column in table.columns), F.lit(0)).cast("bigint")
            counts = [F.count(F.lit(1)).alias("row_count"), filled.alias("filled_cells")]
            parts.append(table.agg(*counts[:1 + cells]).select(F.lit(name).alias("table_name"), "*"))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def register_views(tables, names) -> list[str]:
    """Make tables queryable in SQL: a temporary view per name over ``tables.table(name)``
    (for example the silver tables of ``SilverTables``). Returns the view names."""
    for name in names:
        tables.table(name).createOrReplaceTempView(name)
    return list(names)


def scan_table(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A stored table by its (optionally database-qualified) name."""
    return spark.table(qualified_name)
