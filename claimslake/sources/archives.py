"""Zip deliveries: unpack every archive into the landing area and list what landed.

The archives arrive as a binary-file listing (``path``, ``modificationTime``, ``length``,
``content``), which is what ``spark.read.format("binaryFile")`` returns for a folder of
zips. Unpacking runs on the executors with ``mapInArrow``, one archive per row, so many
archives unpack in parallel and no archive passes through the driver. Members are
streamed to storage in chunks; they are never held whole in memory.

Each member lands at ``<landing_dir>/<archive stem>-<path hash>/<member name>``. A member
is first written under a temporary name and then moved into place, so a task that is
retried (or a rerun of the whole job) replaces a file with identical bytes instead of
duplicating it. Characters of a member name that could lead out of the archive's folder or
that a file system may refuse are written as ``%XX``; the manifest keeps the stored name. An
archive whose directory cannot be read (cut short, not a zip) lands nothing and is reported
with its error instead, and so is a damaged or encrypted member.
"""

from __future__ import annotations

import csv
import hashlib
import io
import posixpath
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The unpacking code runs in Python tasks; ship this module's functions with the task
# so executors need only pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST_SCHEMA = ("archive string, member string, n_bytes bigint, landed_path string, error string, "
                   "archive_modified timestamp, archive_length bigint")

_CHUNK = 1 << 20

# What reading a damaged, encrypted or unsupported archive or member raises.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, EOFError, OSError,
              RuntimeError, ValueError)


def archive_folder(archive_path: str) -> str:
    """Folder name of an archive in the landing area: its file stem plus a short hash of
    its full path, so two archives with the same file name never collide."""
    name = posixpath.basename(archive_path.rstrip("/"))
    stem = name[:-4] if name.lower().endswith(".zip") else name
    digest = hashlib.sha1(archive_path.encode("utf-8")).hexdigest()[:8]
    return f"{stem}-{digest}"


def safe_member_path(member: str) -> str:
    """A relative path for any member name, different for different names."""
    parts = []
    for part in member.split("/"):
        part = re.sub(r'[%\\:*?"<>|\x00-\x1f]', lambda found: f"%{ord(found[0]):02X}", part)
        parts.append("%" if not part else part.replace(".", "%2E") if part in (".", "..") else part)
    return "/".join(parts)


def _filesystem(location: str):
    """The store and its own path of a landing location (a path or any URI)."""
    from pyarrow import fs
    if "://" in location or location.startswith("file:"):
        # Names are meant literally, so what would be decoded in a URI is encoded first.
        plain = quote(re.sub("^s3[an]://", "s3://", location), safe="/:@?&=+,;")
        return fs.FileSystem.from_uri(plain)
    return fs.LocalFileSystem(), location


def _land(filesystem, target: str, source) -> int:
    directory = posixpath.dirname(target)
    filesystem.create_dir(directory, recursive=True)
    temporary = posixpath.join(directory, f".{posixpath.basename(target)}.{uuid.uuid4().hex}.part")
    written = 0
    try:
        with filesystem.open_output_stream(temporary) as out:
            while chunk := source.read(_CHUNK):
                out.write(chunk)
                written += len(chunk)
    except UNREADABLE:
        filesystem.delete_file(temporary)
        raise
    filesystem.move(temporary, target)
    return written


def unpack_archive(archive_path: str, content, landing_dir: str) -> list[tuple]:
    """Land the members of one archive; one manifest row per file member, or a single
    row carrying the error when the archive cannot be read.

    ``content`` is the archive's bytes or a seekable file object over them."""
    filesystem, root = _filesystem(landing_dir)
    source = io.BytesIO(content) if isinstance(content, (bytes, bytearray)) else content
    try:
        bundle = zipfile.ZipFile(source)
        members = bundle.infolist()
    except UNREADABLE as exc:
        return [(archive_path, None, None, None, f"unreadable archive: {exc}")]
    rows = []
    for info in members:
        if info.is_dir():
            continue
        place = f"{archive_folder(archive_path)}/{safe_member_path(info.filename)}"
        try:
            with bundle.open(info) as source:
                written = _land(filesystem, posixpath.join(root, place), source)
        except UNREADABLE as exc:
            rows.append((archive_path, info.filename, info.file_size, None, f"unreadable member: {exc}"))
            continue
        rows.append((archive_path, info.filename, written, f"{landing_dir.rstrip('/')}/{place}", None))
    return rows


def read_archive_listing(spark, folder: str, pattern: str = "*.zip") -> DataFrame:
    """The zip files under ``folder`` (searched recursively) as a binary-file listing:
    ``path``, ``modificationTime``, ``length``, ``content``. Files are read by the tasks
    that unpack them; large archives each get their own task."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder))


def unpack_archives(archives: DataFrame, landing_dir: str) -> DataFrame:
    """Unpack every archive row of a binary-file listing; returns the manifest
    (``archive``, ``member``, ``n_bytes``, ``landed_path``, ``error``).

    The returned plan lands files when it runs: materialise it once (for example by
    storing it) rather than acting on it several times.
    """
    out_schema = pa.schema([("archive", pa.string()), ("member", pa.string()),
                            ("n_bytes", pa.int64()), ("landed_path", pa.string()),
                            ("error", pa.string()), ("archive_modified", pa.timestamp("us", "UTC")),
                            ("archive_length", pa.int64())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, cell, modified, length in zip(*batch.columns):
                # Read the archive in place from the Arrow buffer (no copy into Python).
                content = pa.BufferReader(cell.as_buffer()) if cell.is_valid else b""
                # The version of the archive goes along, so a rerun can skip it.
                version = (modified.as_py(), length.as_py())
                rows = [(*row, *version) for row in unpack_archive(path.as_py(), content, landing_dir)]
                if rows:
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(out_schema.names, r)) for r in rows], schema=out_schema)

    modified = (F.col("modificationTime") if "modificationTime" in archives.columns
                else F.lit(None).cast("timestamp"))
    length = F.col("length") if "length" in archives.columns else F.length("content").cast("bigint")
    return archives.select("path", "content", modified, length).mapInArrow(unpack, MANIFEST_SCHEMA)


def unlanded(archives: DataFrame, previous: DataFrame) -> DataFrame:
    """The archives of a listing not yet landed in that exact version (same path,
    modification time and length) according to a previous manifest."""
    seen = previous.select("archive", "archive_modified", "archive_length").distinct()
    same = ((archives["path"] == seen["archive"])
            & (archives["modificationTime"] == seen["archive_modified"])
            & (archives["length"] == seen["archive_length"]))
    return archives.join(seen, same, "left_anti")


def still_delivered(previous: DataFrame, archives: DataFrame) -> DataFrame:
    """Rows of a previous manifest whose archive is still in the listing unchanged."""
    listing = archives.select("path", "modificationTime", "length")
    same = ((previous["archive"] == listing["path"])
            & (previous["archive_modified"] == listing["modificationTime"])
            & (previous["archive_length"] == listing["length"]))
    return previous.join(listing, same, "left_semi")


def landed_files(manifest: DataFrame) -> DataFrame:
    """The files that landed: ``archive``, ``member``, ``n_bytes``."""
    return manifest.where(F.col("error").isNull() & F.col("landed_path").isNotNull()) \
        .select("archive", "member", "n_bytes")


def unreadable(manifest: DataFrame) -> DataFrame:
    """Archives and members that could not be landed, with the reason."""
    return manifest.where(F.col("error").isNotNull()).select("archive", "member", "error")


def exports_of(manifest: DataFrame, file_name: str) -> DataFrame:
    """The landed copies of one CSV export, whatever their folder and case."""
    stored_name = F.lower(F.regexp_extract("member", r"([^/\\\\]*)$", 1))
    return manifest.where(F.col("landed_path").isNotNull() & (stored_name == file_name.lower()))


def landed_exports(manifest: DataFrame, file_name: str, columns: Sequence[str],
                   with_archive: bool = False) -> DataFrame:
    """The rows of every landed copy of one CSV export, as text, and if asked for the
    ``archive`` that each came in.

    ``file_name`` is matched whatever the folder and case. Each file's own header says where
    its columns are, in any order and case; a column that it lacks is NULL, as is an empty
    field. Files are parsed by the tasks, in constant memory, one file per row of the manifest.
    """
    names = [*columns, "archive"] if with_archive else [*columns]
    schema = pa.schema([(name, pa.string()) for name in names])
    files = exports_of(manifest, file_name).select("landed_path", "archive")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(*(column.to_pylist() for column in batch.columns)):
                for rows in csv_rows(path, columns):
                    values = [*zip(*rows), *([[archive] * len(rows)] if with_archive else [])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.string()) for column in values], schema=schema)

    ddl = ", ".join(f"`{name}` string" for name in names)
    return files.repartition("landed_path").mapInArrow(parse, ddl)


def csv_rows(path: str, columns: Sequence[str], at_once: int = 10_000) -> Iterator[list[list]]:
    """Lists of up to ``at_once`` rows of a UTF-8 CSV file, with ``columns`` in their order."""
    store, place = _filesystem(path)
    csv.field_size_limit(1 << 30)
    with io.TextIOWrapper(store.open_input_stream(place), "utf-8-sig", "replace", newline="") as text:
        reader = csv.reader(text)
        header = [name.strip().lower() for name in next(reader, [])]
        places = [header.index(name.lower()) if name.lower() in header else None for name in columns]
        rows = []
        for row in reader:
            if row:
                rows.append([row[at] or None if at is not None and at < len(row) else None
                             for at in places])
            if len(rows) == at_once:
                yield rows
                rows = []
        if rows:
            yield rows
