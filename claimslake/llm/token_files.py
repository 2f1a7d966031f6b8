"""Token-id files: flat unsigned integers plus 64-bit document offsets, memory-mapped.

A dataset is a folder with one pair of files per partition of the documents, in ascending
document order over the partitions:

* ``<n>.bin``: the ids of the partition's documents back to back, little-endian, 16 bits
  each where the vocabulary allows it and 32 otherwise;
* ``<n>.idx``: little-endian 64-bit integers: the number of documents d, then d document
  ids, then d + 1 offsets into the ids, counted in ids from the partition's start.

Where a partition starts in the whole dataset (its base) is the prefix sum of the id counts
of those before it. Files are written under a temporary name and moved into place, so a
repeated task leaves the same file.
"""

from __future__ import annotations

import uuid
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.llm.texts import python_rows, record_batch
from claimslake.llm.word_ids import word_tokenizer

#: Ids up to this many fit 16 bits.
SHORT_VOCABULARY = 1 << 16
#: Ids gathered before they are written.
BUFFERED_BYTES = 8 << 20

PARTS = "part int, path string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                      partitions: int | None = None) -> DataFrame:
    """Encode every whole text and write the dataset; return one row per file pair.

    ``docs`` needs ``doc_id`` (long, never null) and ``text``; other columns are ignored. A
    NULL or empty text gives just ``end_id``, which follows every document. Repeated ids are
    kept, each as a document of its own. ``folder`` must be reachable by every executor (a
    mounted folder or any store that Arrow can open). The result has the columns ``part``,
    ``path`` (without suffix), ``n_docs``, ``n_ids`` and ``base``; an empty table gives no row.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(partitions, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    schema = pa.schema([("part", pa.int32()), ("path", pa.string()),
                        ("n_docs", pa.int64()), ("n_ids", pa.int64())])

    def write(batches):
        tokenizer = word_tokenizer(tokenizer_path)
        short = tokenizer.tokenizer.get_vocab_size() <= SHORT_VOCABULARY > end_id
        end = np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, attempt = f"{root}/{part:06d}", uuid.uuid4().hex
        doc_ids, lengths, buffer, buffered = [], [], [], 0

        def flush(out):
            ids = np.frombuffer(b"".join(buffer), "<u4")
            out.write((ids.astype("<u2") if short else ids).tobytes())
            buffer.clear()

        with store.open_output_stream(f"{path}.bin.{attempt}") as out:
            for rows in python_rows(batches):
                for doc_id, text in rows:
                    ids = tokenizer.encode(text) + end
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // 4)
                    buffer.append(ids)
                    buffered += len(ids)
                    if buffered >= BUFFERED_BYTES:
                        flush(out)
                        buffered = 0
            flush(out)
        index = np.array([len(doc_ids), *doc_ids, 0, *accumulate(lengths)], "<i8")
        with store.open_output_stream(f"{path}.idx.{attempt}") as out:
            out.write(index.tobytes())
        for suffix in ("bin", "idx"):
            store.move(f"{path}.{suffix}.{attempt}", f"{path}.{suffix}")
        if doc_ids:
            yield record_batch([(part, f"{folder}/{part:06d}", len(doc_ids), sum(lengths))], schema)

    # One small row per file pair, not per document, goes to the driver.
    parts = sorted(map(tuple, ordered.mapInArrow(write, PARTS).collect()))
    bases = accumulate((n_ids for *_, n_ids in parts), initial=0)
    return spark.createDataFrame([(*part, base) for part, base in zip(parts, bases)],
                                 f"{PARTS}, base long")


def open_ids(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, document ids and offsets of one file pair; ids of a mounted folder are
    memory-mapped, so only the pages that are used get read."""
    store, root = fs.FileSystem.from_uri(path)
    with store.open_input_stream(f"{root}.idx") as file:
        index = np.frombuffer(file.read(), "<i8")
    count = int(index[0])
    doc_ids, offsets = index[1:count + 1], index[count + 1:]
    if isinstance(store, fs.LocalFileSystem):
        raw = pa.memory_map(f"{root}.bin").read_buffer()
    else:
        with store.open_input_file(f"{root}.bin") as file:
            raw = file.read_buffer()
    width = len(raw) // int(offsets[-1]) if offsets[-1] else 4
    return np.frombuffer(raw, f"<u{width}"), doc_ids, offsets


def read_token_files(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """One row per document, read back from the files that ``write_token_files`` listed:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id)
    and ``ids_crc32`` (checksum of the ids as little-endian unsigned 32-bit integers)."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def read(batches):
        for rows in python_rows(batches):
            for path, base in rows:
                ids, doc_ids, offsets = open_ids(path)
                bounds = zip(doc_ids.tolist(), offsets.tolist(), offsets[1:].tolist())
                found = [(doc_id, base + start, end - start,
                          zlib.crc32(ids[start:end].astype("<u4").tobytes()))
                         for doc_id, start, end in bounds]
                yield record_batch(found, schema)

    files = parts.select("path", "base")
    return files.repartition(max(1, files.count()), F.col("path")).mapInArrow(read, DOCUMENTS)
