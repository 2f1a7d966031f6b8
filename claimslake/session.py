"""Spark session defaults and shared locations.

The library never hard-codes a storage location. Tables go to the session catalog
(``spark.sql.warehouse.dir``) and streaming checkpoints under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a local run or a
test) do checkpoints fall back to a folder inside the warehouse, which on a cluster is
shared storage as well.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings that make the plans behave the same on a laptop and on a cluster: adaptive
# execution (coalescing, skew-join splitting, runtime broadcast), UTC day boundaries
# and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "claimslake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_path(uri: str) -> str:
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return uri


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse folder as a filesystem path (or URI for remote stores)."""
    return _local_path(spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise a folder in the
    warehouse.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _local_path(configured)
    return os.path.join(warehouse_dir(spark), "_checkpoints")


def source_tag(path: str) -> str:
    """A short stable tag for a source location, used to keep separate checkpoints and
    databases for separate deliveries."""
    place = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode("utf-8")).hexdigest()[:10]


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job wrote itself (recursively), on any filesystem."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a glob pattern matches, sorted, on any filesystem."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().toString() for found in filesystem.globStatus(hadoop_path) or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever filesystem the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(filesystem.exists(hadoop_path))
