"""Hard negatives for contrastive training, mined from labelled vectors.

An anchor's positives are its best matches of its own label. A negative is hard for a
positive when it scores close to it, but below: within a window whose limits are shares of the
positive's score. The windows of one anchor overlap. Their upper limits cut the scores into
disjoint slots; every task keeps the best few rows of each slot, and a window's answer is read
from its own slot downwards. So each row is scored once, however many windows it lies in.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake.llm.texts import cut_lineage
from claimslake.llm.vector_search import is_usable

#: Vectors in one packed block, for anchors and for the rows that they are compared with.
ANCHOR_BLOCK, ROW_BLOCK = 512, 2048
#: Rows per anchor that the shape of the comparison grid assumes.
ROWS_PER_ANCHOR = 50
#: An upper limit that no score reaches.
NO_LIMIT = 2 ** 62

BLOCKS = ("block long, width int, low long, high long, ids binary, labels binary, "
          "vectors binary, limits binary")
FOUND = "anchor_id long, label long, slot int, vec_id long, score long"


def pack_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, label, vector, limits) packed into blocks of at most ``size`` vectors of
    one length, each with its smallest and largest label."""
    arrow = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def matrix(lists, kind):
        widths = lists.value_lengths().to_numpy(zero_copy_only=False)
        return widths, lists.flatten().to_numpy(zero_copy_only=False).astype(kind), np.cumsum(widths) - widths

    def pack(batches):
        for batch in batches:
            ids, labels = (batch.column(at).to_numpy(zero_copy_only=False).astype("<i8") for at in (0, 1))
            widths, values, starts = matrix(batch.column(2), "<f8")
            slots, limits, firsts = matrix(batch.column(3), "<i8")
            for width in np.unique(widths):
                same = np.flatnonzero(widths == width)
                for start in range(0, len(same), size):
                    part = same[start:start + size]
                    most = slots[part].max()
                    # Absent limits repeat the last one, which makes their slots empty.
                    places = firsts[part][:, None] + np.minimum(np.arange(most), slots[part][:, None] - 1)
                    yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip((
                        int(ids[part[0]]), int(width), int(labels[part].min()), int(labels[part].max()),
                        ids[part].tobytes(), labels[part].tobytes(),
                        values[starts[part][:, None] + np.arange(width)].tobytes(),
                        limits[places].tobytes()), arrow)], schema=arrow)

    return rows.select("vec_id", "label", "vector", "limits").mapInArrow(pack, BLOCKS)


def first_per_group(groups: tuple[np.ndarray, ...], scores: np.ndarray, ids: np.ndarray,
                    k: int) -> np.ndarray:
    """Places of the ``k`` first rows of every group, by falling score, then by id."""
    order = np.lexsort((ids, -scores, *groups[::-1]))
    starts = np.zeros(len(order), bool)
    starts[:1] = True
    for group in groups:
        starts[1:] |= group[order][1:] != group[order][:-1]
    positions = np.arange(len(order))
    return order[positions - np.maximum.accumulate(np.where(starts, positions, 0)) < k]


class SlotSearch:
    """The best rows so far in every slot of one block of anchors."""

    def __init__(self, width: int, ids: bytes, labels: bytes, vectors: bytes, limits: bytes, k: int):
        self.ids, self.labels, self.k = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), k
        self.vectors = np.frombuffer(vectors, "<f8").reshape(len(self.ids), width)
        self.limits = np.frombuffer(limits, "<i8").reshape(len(self.ids), -1).astype(float)
        self.best = tuple(np.empty(0, np.int64) for _ in range(4))  # anchor's place, slot, id, score

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Score one block of rows of the anchors' own label, or of the other ones."""
        scores = self.vectors @ vectors.T
        allowed = (self.labels[:, None] == labels) == same_label
        allowed &= self.ids[:, None] != ids
        found = [self.best]
        lower = np.column_stack([self.limits[:, 1:], np.full(len(self.ids), -np.inf)])
        for slot, (most, least) in enumerate(zip(self.limits.T, lower.T)):
            inside = np.where(allowed & (scores <= most[:, None]) & (scores > least[:, None]), scores, -np.inf)
            if len(ids) > self.k:
                enough = np.partition(inside, len(ids) - self.k, axis=1)[:, len(ids) - self.k]
            else:
                enough = np.full(len(self.ids), -np.inf)
            anchors, places = np.nonzero((inside >= enough[:, None]) & (inside > -np.inf))
            found.append((anchors, np.full(len(anchors), slot), ids[places],
                          scores[anchors, places].astype(np.int64)))
        anchors, slots, rows, values = map(np.concatenate, zip(*found))
        first = first_per_group((anchors, slots), values, rows, self.k)
        self.best = tuple(column[first] for column in (anchors, slots, rows, values))

    def result(self, schema: pa.Schema) -> pa.RecordBatch:
        anchors, slots, rows, values = self.best
        columns = (self.ids[anchors], self.labels[anchors], slots, rows, values)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def best_in_slots(anchors: DataFrame, row_blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows in every slot of every anchor, of its own label or of other ones.

    ``anchors`` has ``limits``, falling upper limits of its slots; a slot ends above the next
    limit. Blocks of anchors and rows meet in the cells of a grid, whose shape keeps the number
    of copies near the square root of the number of cells.
    """
    cells = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.isqrt(cells // ROWS_PER_ANCHOR))
    across = max(1, cells // down)
    arrow = to_arrow_schema(StructType.fromDDL(FOUND))

    def placed(blocks: DataFrame, own: int, others: int, step: int, other_step: int) -> DataFrame:
        place = F.pmod(F.xxhash64("block", "ids"), F.lit(own)) * step
        return blocks.withColumn("cell", F.explode(F.transform(
            F.sequence(F.lit(0), F.lit(others - 1)), lambda other: place + other * other_step)))

    one = placed(pack_blocks(anchors, ANCHOR_BLOCK), down, across, across, 1).select(
        "cell", "width", *(F.col(name).alias(f"anchor_{name}") for name in
                           ("low", "high", "ids", "labels", "vectors", "limits")))
    two = placed(row_blocks, across, down, 1, across).select(
        "cell", "width", "low", "high", "ids", "labels", "vectors")
    if same_label:
        useful = (F.col("low") <= F.col("anchor_high")) & (F.col("anchor_low") <= F.col("high"))
    else:
        useful = F.least("low", "anchor_low") < F.greatest("high", "anchor_high")
    # An explicit number of partitions: these few, large rows mean much work for their size.
    pairs = (one.repartition(cells, "cell", "width").join(two.repartition(cells, "cell", "width"),
                                                          ["cell", "width"]).filter(useful)
             .select("width", "anchor_ids", "anchor_labels", "anchor_vectors", "anchor_limits",
                     "ids", "labels", "vectors"))

    def search(batches):
        current, key = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                width, *anchor, ids, labels, vectors = (column[at].as_py() for column in batch.columns)
                if (width, anchor[:2]) != key:
                    if current:
                        yield current.result(arrow)
                    key, current = (width, anchor[:2]), SlotSearch(width, *anchor, k)
                ids = np.frombuffer(ids, "<i8")
                current.add(ids, np.frombuffer(labels, "<i8"),
                            np.frombuffer(vectors, "<f8").reshape(len(ids), width), same_label)
        if current:
            yield current.result(arrow)

    order = Window.partitionBy("anchor_id", "label", "slot").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, FOUND).withColumn("place", F.row_number().over(order))
            .filter(F.col("place") <= k).drop("place"))


def _hundredth(value: Column) -> Column:
    """A hundredth of a whole number, rounded down, without rounding errors."""
    return ((value - F.pmod(value, F.lit(100))) / 100).cast("long")


def mine_hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For every anchor and each of its positives the best hard negatives: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score`` and the anchor's ``label``.

    ``rows`` needs ``vec_id`` (long), ``label`` (whole number) and ``vector`` (array of whole
    numbers held as doubles, with inner products below 2**53, so that they are exact);
    ``is_anchor`` is a condition on ``vec_id``. Positives are the anchor's best ``positives``
    other rows of its label by inner product; negatives have another label and a score from
    ``least_percent`` to ``most_percent`` of the positive's. Ties go to the smaller id, and
    fewer matches give fewer rows.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part.
    Vectors are compared with those of the same length only. Rows that repeat both id and label
    count once, with their smallest vector; an id under several labels counts under each, but
    never matches itself.
    """
    used = (rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable("vector"))
            .select("vec_id", F.col("label").cast("long").alias("label"), "vector"))
    used = (used.groupBy("label", "vec_id").agg(F.min("vector").alias("vector"))
            .withColumn("limits", F.array(F.lit(NO_LIMIT))))
    # Sorted by label, most blocks hold one label and skip the comparisons they have no use for.
    blocks = pack_blocks(used.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id"),
                         ROW_BLOCK)
    anchors = used.filter(is_anchor)
    near = cut_lineage(best_in_slots(anchors, blocks, positives, same_label=True)
                       .groupBy("anchor_id", "label")
                       .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
                            .alias("positives")))
    limits = F.transform("positives", lambda match: _hundredth(-match["below"] * most_percent))
    windows = anchors.drop("limits").join(near.select(F.col("anchor_id").alias("vec_id"), "label",
                                                      limits.alias("limits")), ["vec_id", "label"])
    slots = (best_in_slots(windows, blocks, negatives, same_label=False)
             .groupBy("anchor_id", "label")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot")))
                  .alias("negatives")))
    # Slots fall in score, so a window's best rows are the first ones from its own slot on.
    windows = near.join(slots, ["anchor_id", "label"]).select(
        "anchor_id", "label", "negatives", F.posexplode("positives").alias("place", "positive"))
    score = -F.col("positive.below")
    best = F.slice(F.filter("negatives", lambda row: row["slot"] >= F.col("place")), 1, negatives)
    hard = F.filter(best, lambda row: score * least_percent <= -row["below"] * 100)
    return windows.select("anchor_id", "label", "positive", F.posexplode(hard).alias("at", "negative")).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"), score.alias("positive_score"),
        (-F.col("negative.below")).alias("negative_score"), "label")
