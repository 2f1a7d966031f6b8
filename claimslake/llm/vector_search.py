"""Exact top-k search by inner product, with a table of pivot distances.

The distances of every vector to a few pivots are computed once. By the triangle inequality
their largest difference bounds the distance of a query and a candidate from below, and so
their inner product from above. Candidates are scored in the order of that bound until the
next bound cannot reach the query's k-th best score; the answer is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIVOTS = 16
#: Vectors in one packed block, for queries and for candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8192
#: Candidates scored before the stopping test is repeated.
STEP = 1024
#: Relative slack of the bounds, far above the rounding error of their computation.
SLACK = 1e-9

BLOCKS = "block long, width int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def pack_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, vector of doubles) packed into blocks of at most ``size`` equally long
    vectors, so that a join moves few large rows."""
    arrow = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def pack(batches):
        for batch in batches:
            lists = batch.column(1)
            widths = lists.value_lengths().to_numpy(zero_copy_only=False)
            values, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(widths) - widths
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                for start in range(0, len(rows), size):
                    part = rows[start:start + size]
                    matrix = values[starts[part][:, None] + np.arange(width)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(ids[part[0]])], pa.int64()), pa.array([int(width)], pa.int32()),
                        pa.array([ids[part].astype("<i8").tobytes()], pa.binary()),
                        pa.array([matrix.astype("<f8").tobytes()], pa.binary())], schema=arrow)

    return vectors.mapInArrow(pack, BLOCKS)


def unpack_block(width: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(vectors, "<f8").reshape(len(ids), width)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of every vector to every pivot."""
    result = np.empty((len(vectors), len(pivots)))
    for place, pivot in enumerate(pivots):
        result[:, place] = np.sqrt(((vectors - pivot) ** 2).sum(axis=1))
    return result


class BlockSearch:
    """The best candidates so far of one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.to_pivots, self.norms = distances(vectors, pivots), (vectors ** 2).sum(axis=1)
        self.scores = [np.empty(0) for _ in ids]
        self.found = [np.empty(0, np.int64) for _ in ids]

    def add(self, ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray) -> None:
        """Search one block of candidates, best bound first."""
        norms = (vectors ** 2).sum(axis=1)
        for place, query in enumerate(self.vectors):
            nearest = np.zeros(len(ids))
            for pivot, away in zip(to_pivots.T, self.to_pivots[place]):
                np.maximum(nearest, np.abs(pivot - away), out=nearest)
            total = norms + self.norms[place]
            bounds = (total - nearest ** 2) / 2 + SLACK * total
            bounds[ids == self.ids[place]] = -np.inf
            self._evaluate(place, query, ids, vectors, bounds)

    def _evaluate(self, place, query, ids, vectors, bounds) -> None:
        scores, found = self.scores[place], self.found[place]
        if len(scores) == self.k:
            left = np.flatnonzero(bounds >= scores[-1])
        else:
            left = np.flatnonzero(bounds > -np.inf)
        left = left[np.argsort(-bounds[left])]
        for start in range(0, len(left), STEP):
            if len(scores) == self.k and bounds[left[start]] < scores[-1]:
                break
            part = left[start:start + STEP]
            scores = np.concatenate([scores, vectors[part] @ query])
            found = np.concatenate([found, ids[part]])
            best = np.lexsort((found, -scores))[:self.k]
            scores, found = scores[best], found[best]
        self.scores[place], self.found[place] = scores, found

    def result(self, schema: pa.Schema) -> pa.RecordBatch:
        counts = [len(found) for found in self.found]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(self.ids, counts), pa.int64()),
            pa.array(np.concatenate(self.found), pa.int64()),
            pa.array(np.concatenate(self.scores).astype(np.int64), pa.int64())], schema=schema)


def is_usable(column: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` best candidates by inner product: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.

    Both tables need ``vec_id`` (long) and ``vector`` (array of whole numbers held as doubles,
    with inner products below 2**53 so that they are exact). A query is never its own match;
    ties go to the smaller id; fewer candidates give fewer rows. Vectors are compared with
    those of the same length only. NULL ids, NULL vectors and vectors with a NULL or
    non-finite component take no part.
    """
    spark = candidates.sparkSession
    usable = F.col("vec_id").isNotNull() & is_usable("vector")
    queries, candidates = (df.select("vec_id", "vector").filter(usable) for df in (queries, candidates))
    # A fixed number of pivots, spread by a hash of their ids.
    chosen = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("block", "ids"), F.lit(groups)).cast("int")
    query_blocks = pack_blocks(queries, QUERY_BLOCK).select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "width",
        F.col("block").alias("query_block"), F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"))
    candidate_blocks = pack_blocks(candidates, CANDIDATE_BLOCK).withColumn("group", group)
    pairs = query_blocks.join(candidate_blocks, ["group", "width"]).select(
        "width", "query_block", "query_ids", "query_vectors", "block", "ids", "vectors")
    arrow = to_arrow_schema(StructType.fromDDL(FOUND))

    def search(batches):
        search, key, tables = None, None, {}
        for batch in batches:
            for at in range(batch.num_rows):
                width, query_block, query_ids, query_vectors, block, ids, vectors = (
                    column[at].as_py() for column in batch.columns)
                pivots = np.array([row.vector for row in chosen if len(row.vector) == width],
                                  float).reshape(-1, width)
                if (width, query_block, query_ids) != key:
                    if search:
                        yield search.result(arrow)
                    key = (width, query_block, query_ids)
                    search = BlockSearch(*unpack_block(width, query_ids, query_vectors), pivots, k)
                if (block, ids) not in tables:
                    if len(tables) >= 16:
                        tables.clear()
                    unpacked = unpack_block(width, ids, vectors)
                    tables[block, ids] = (*unpacked, distances(unpacked[1], pivots))
                search.add(*tables[block, ids])
        if search:
            yield search.result(arrow)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
