"""Tables that a stream appends to batch by batch, each batch exactly once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from claimslake.session import matching_paths


class BatchTable:
    """Parquet files under ``folder``, one complete copy per micro-batch.

    A batch that is repeated after a stop finds its complete copy and writes nothing; an
    incomplete one is never read. So files are only ever added."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _complete(self) -> dict[int, str]:
        found = {}
        for marker in matching_paths(self.spark, f"{self.folder}/batch-*/*/_SUCCESS"):
            path = marker.rsplit("/", 1)[0]
            found.setdefault(int(path.rsplit("/", 2)[1].removeprefix("batch-")), path)
        return found

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of a batch unless it is stored already."""
        if batch not in self._complete():
            rows.write.parquet(f"{self.folder}/batch-{batch}/{uuid.uuid4().hex}")

    def _read(self, paths: list[str]) -> DataFrame:
        return (self.spark.read.schema(self.schema).parquet(*paths) if paths
                else self.spark.createDataFrame([], self.schema))

    def rows(self, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those before a given one."""
        return self._read([path for batch, path in self._complete().items() if before is None or batch < before])

    def newest(self, before: int | None = None) -> DataFrame:
        """The rows of the last batch, or of the last one before a given one."""
        batches = {batch: path for batch, path in self._complete().items() if before is None or batch < before}
        return self._read([batches[max(batches)]] if batches else [])
