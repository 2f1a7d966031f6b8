"""Near-duplicate detection by consistent weighted sampling.

A document is a bag of five-word shingles weighted by TF-IDF. Improved consistent weighted
sampling draws samples of which two documents share a fraction equal to their weighted
Jaccard similarity. Samples are grouped into bands; documents that agree on a whole band meet
in a bucket, where each is compared with the bucket's first document on their whole texts.
Those that differ from it meet again in smaller buckets, told apart by further samples.
Verified links are joined into classes. Where a bucket still holds several classes whose
documents were not compared, an exact join on their rarest shingles finds the links between
them, so a bucket is never expanded into all of its pairs.

Only sketches and links are grouped; exact copies are represented by one document each.
"""

from __future__ import annotations

import functools
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake.llm.texts import cut_lineage, map_rows, python_rows, record_batch

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Share by which bounds on summed weights are loosened, as sums of floats are rounded.
ROUNDING = 1e-5
BANDS, BAND_SAMPLES = 10, 4
#: Further samples that divide the buckets of documents that differ from their first one.
EXTRA_SAMPLES = 4
#: Shingles in fewer than this share of documents have full weight; rarer is no rarer.
COMMON_SHARE = 0.01
LEAST_WEIGHT = 0.05
#: Document frequencies are counted in this many hashed slots. A slot's noise is the mean
#: number of shingles per document over the number of slots, whatever the number of documents.
SLOT_BITS = 20
#: Blocks in which the counts of the slots are summed.
SLOT_BLOCKS = 256

TABLE_BITS = 16
_words = re.compile(r"\w+").findall
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a multiply-xorshift finalizer)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, in text order; a shorter text is one shingle, and a
    text without words has none."""
    words = _words((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    length = min(SHINGLE_WORDS, len(words))
    count = len(words) - length + 1
    joined = np.zeros(count, np.uint64)
    for place in range(length):
        joined = joined * _MIX + hashes[place:place + count]
    return mix(joined)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts every slot occurs, and the number of texts with words.

    Reads ``text`` and ``part``: a text that several rows hold counts once when their parts
    add up to 1. Tasks hand on all of their counts in blocks, which are summed on the
    executors, so the result does not depend on how the rows are laid out.
    """
    schema = StructType.fromDDL("block int, counts binary")
    arrow = to_arrow_schema(schema)

    def count(batches):
        # The last block holds the number of texts.
        totals = np.zeros((SLOT_BLOCKS + 1, (1 << SLOT_BITS) // SLOT_BLOCKS))
        flat = totals.reshape(-1)
        for rows in python_rows(batches):
            for text, part in rows:
                hashes = shingles(text)
                if len(hashes):
                    flat[np.unique(slots(hashes))] += part
                    totals[-1, 0] += part
        yield record_batch([(block, counts.tobytes()) for block, counts in
                            enumerate(totals.astype(np.float32)) if counts.any()], arrow)

    def add(batches):
        totals = {}
        for rows in python_rows(batches):
            for block, counts in rows:
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.float32).astype(float)
        yield record_batch([(block, counts.tobytes()) for block, counts in totals.items()], arrow)

    summed = (texts.select("text", "part").mapInArrow(count, schema)
              .repartition(SLOT_BLOCKS // 4, "block").mapInArrow(add, schema).toArrow())
    totals = np.zeros((SLOT_BLOCKS + 1, (1 << SLOT_BITS) // SLOT_BLOCKS))
    for block, counts in zip(*(column.to_pylist() for column in summed.columns)):
        totals[block] += np.frombuffer(counts)
    totals = np.rint(totals).astype(np.int64)
    return totals[:-1].reshape(-1), int(totals[-1, 0])


def text_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's checksum ``copy`` and the smallest id with that text, ``chosen``,
    for every row; ``rows`` is the number of rows with the chosen id and that text."""
    copies = docs.select("doc_id", F.unhex(F.md5("text")).alias("copy"))
    chosen = (copies.filter("copy is not null").groupBy("copy", "doc_id").agg(F.count("*").alias("rows"))
              .groupBy("copy").agg(F.min("doc_id").alias("chosen"), F.min_by("rows", "doc_id").alias("rows")))
    return copies.join(chosen, "copy", "left")


def common_shingles(docs: DataFrame, copies: DataFrame | None = None) -> list[tuple[int, float]]:
    """(slot, share of texts) of the shingles in at least ``COMMON_SHARE`` of all texts.

    Equal texts count once: being copied often does not make a text's own wording common.
    """
    copies = text_copies(docs) if copies is None else copies
    chosen = (copies.filter("doc_id = chosen").select("doc_id", "copy", (1 / F.col("rows")).alias("part"))
              .distinct())
    texts = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("copy"))
    # The same plan at every size; the ids of a large corpus do not fit in a broadcast.
    counts, total = slot_counts(texts.join(chosen.hint("shuffle_hash"), ["doc_id", "copy"]))
    often = np.flatnonzero(counts >= max(1, COMMON_SHARE * total))
    return [(slot, n / total) for slot, n in zip(often.tolist(), counts[often].tolist())]


def slot_weights(common: list[tuple[int, float]]) -> np.ndarray:
    """The inverse-document-frequency weight of every slot, 1 where not common."""
    weights = np.ones(1 << SLOT_BITS, np.float32)
    for slot, share in common:
        weights[slot] = max(LEAST_WEIGHT, math.log(1 / min(share, 1)) / math.log(1 / COMMON_SHARE))
    return weights


def weighted_shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles (ascending) and their TF-IDF weights."""
    hashes, times = np.unique(shingles(text), return_counts=True)
    return hashes, times * weights[slots(hashes)]


def weighted_jaccard(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over sum of the larger weights; 0 if either is empty."""
    _, left, right = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(one[1][left], two[1][right]).sum())
    total = float(one[1].sum() + two[1].sum()) - shared
    return shared / total if total else 0.0


@functools.lru_cache(maxsize=1)
def gamma_quantiles() -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution, and their logarithms."""
    x = np.linspace(0, 40, 400_001)
    middles = (np.arange(1 << TABLE_BITS) + 0.5) / (1 << TABLE_BITS)
    quantiles = np.interp(middles, 1 - (1 + x) * np.exp(-x), x)
    return quantiles.astype(np.float32), np.log(quantiles).astype(np.float32)


def draw_samples(hashes: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """``count`` consistent weighted samples, each as a 64-bit value.

    For every sample, a shingle has fixed random r, c ~ Gamma(2, 1) and b ~ U(0, 1). With
    t = floor(ln w / r + b), the sample is the shingle (and its t) with the smallest
    ln c - r (t - b) - r.
    """
    r_table, c_table = gamma_quantiles()
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64) * _MIX) | np.uint64(1)
    mask, scale = np.uint64((1 << TABLE_BITS) - 1), np.float32(2.0 ** -TABLE_BITS)
    least = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    block = 2048
    for start in range(0, len(hashes), block):
        part = hashes[start:start + block]
        log_weights = np.log(weights[start:start + block]).astype(np.float32)
        random = part * seeds[:, None]
        random ^= random >> np.uint64(29)
        random *= _MIX
        random >>= np.uint64(64 - 3 * TABLE_BITS)
        r = r_table[random & mask]
        random >>= np.uint64(TABLE_BITS)
        value = c_table[random & mask]
        random >>= np.uint64(TABLE_BITS)
        b = random.astype(np.float32)
        b *= scale
        t = log_weights / r
        t += b
        np.floor(t, out=t)
        b -= t
        b -= 1
        b *= r
        value += b
        best = value.argmin(axis=1)
        rows = np.arange(count)
        found = value[rows, best]
        better = found < least
        least[better] = found[better]
        drawn = mix(part[best] + t[rows, best].astype(np.int64).astype(np.uint64) * _MIX)
        samples[better] = drawn[better]
    return samples


def band_keys(samples: np.ndarray) -> list[int]:
    """One key per band, from all of its samples and the band's number."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for place in range(BAND_SAMPLES):
        keys = mix(keys * _MIX + samples[place:BANDS * BAND_SAMPLES:BAND_SAMPLES])
    return keys.astype(np.int64).tolist()


def sketch(docs: DataFrame, common: list[tuple[int, float]]) -> DataFrame:
    """Per document: ``doc_id``, the keys of its ``bands``, and its ``extras`` (samples)."""
    def prepare():
        weights = slot_weights(common)

        def draw(text):
            found = weighted_shingles(text, weights)
            if not len(found[0]):
                return [], []
            samples = draw_samples(*found, BANDS * BAND_SAMPLES + EXTRA_SAMPLES)
            extras = samples[BANDS * BAND_SAMPLES:].astype(np.int64).tolist()
            return band_keys(samples), extras

        return draw

    return map_rows(docs, ["text"], "bands array<long>, extras array<long>", prepare)


def compare(pairs: DataFrame, texts: DataFrame, common: list[tuple[int, float]]) -> DataFrame:
    """``a``, ``b`` and ``alike`` for pairs of document ids, from their whole texts."""
    def prepare():
        weights = slot_weights(common)

        @functools.lru_cache(maxsize=64)
        def leader(_, text):
            return weighted_shingles(text, weights)

        return lambda b, text_a, text_b: (weighted_jaccard(
            weighted_shingles(text_a, weights), leader(b, text_b)) >= SIMILARITY,)

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(two, "b")
    return map_rows(both, ["b", "text_a", "text_b"], "alike boolean", prepare, carry=("a", "b"))


def _crowded(members: DataFrame) -> DataFrame:
    """Members (``key``, ``doc_id``) of the buckets that hold two documents or more, with the
    bucket's smallest id as ``leader``."""
    leaders = (members.groupBy("key")
               .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .filter("leader < last").drop("last"))
    return cut_lineage(members.join(leaders, "key"))


def _mixed(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose ``key`` is found in two classes or more."""
    mixed = (members.groupBy("key")
             .agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
             .filter("least < most").select("key"))
    return members.join(mixed, "key", "left_semi")


def rare_prefix(text: str | None, weights: np.ndarray, counts: np.ndarray) -> tuple[float, list, list]:
    """The text's total weight, its rarest shingles, and for each of these the weight from it
    on, in order of rarity.

    What two similar texts share weighs at least ``SIMILARITY`` of either, so the rarest
    shingle that they share has that much weight from it on in both. Shingles that no other
    text has are left out.
    """
    hashes, own = weighted_shingles(text, weights)
    times = counts[slots(hashes)]
    order = np.lexsort((hashes, times))
    rest = np.cumsum(own[order][::-1], dtype=float)[::-1]
    total = float(rest[0]) if len(rest) else 0.0
    kept = (rest >= SIMILARITY * total * (1 - ROUNDING)) & (times[order] > 1)
    return total, hashes[order][kept].astype(np.int64).tolist(), rest[kept].tolist()


def remaining_links(buckets: DataFrame, texts: DataFrame, classes: DataFrame,
                    common: list[tuple[int, float]]) -> DataFrame | None:
    """Verified links between documents that share a bucket and are in different classes,
    where neither is the bucket's leader; None if there is no such bucket.

    Leaders were compared with their whole buckets. The others are joined on their rarest
    shingles; pairs are compared if the weight from the shared one on can make them similar.
    """
    others = (buckets.filter("doc_id != leader").join(classes, "doc_id", "left")
              .select("key", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    waiting = cut_lineage(_mixed(others).select("doc_id", "class_id").distinct())
    if waiting.isEmpty():
        return None
    own = texts.join(waiting.hint("shuffle_hash"), "doc_id")
    counts, _ = slot_counts(own.select("text", F.lit(1.0).alias("part")))
    shared = own.sparkSession.sparkContext.broadcast(np.minimum(counts, 2 ** 31 - 1).astype(np.int32))

    def prepare():
        weights = slot_weights(common)
        return lambda text: rare_prefix(text, weights, shared.value)

    prefixes = map_rows(own, ["text"], "total double, keys array<long>, rests array<double>",
                        prepare, carry=("doc_id", "class_id"))
    entries = cut_lineage(_mixed(prefixes.select(
        "doc_id", "class_id", "total", F.inline(F.arrays_zip(F.col("keys").alias("key"),
                                                             F.col("rests").alias("rest"))))))
    one, two = (entries.select("key", *(F.col(name).alias(f"{name}_{side}") for name in
                                        ("doc_id", "class_id", "total", "rest"))) for side in "ab")
    least = SIMILARITY / (1 + SIMILARITY) * (1 - ROUNDING)
    # The lighter text has even more weight from the shared shingle on. With that limit before the
    # join, texts that share a template but are not similar do not meet.
    lighter = one.filter(F.col("rest_a") >= 2 * least * F.col("total_a"))
    pairs = (lighter.join(two, "key")
             .filter((F.col("total_a") <= F.col("total_b")) & (F.col("class_id_a") != F.col("class_id_b"))
                     & (F.least("rest_a", "rest_b") >= least * (F.col("total_a") + F.col("total_b"))))
             .select(F.greatest("doc_id_a", "doc_id_b").alias("a"), F.least("doc_id_a", "doc_id_b").alias("b"))
             .distinct())
    return cut_lineage(compare(pairs, texts, common).filter("alike").select("a", "b"))


def find_links(buckets: DataFrame, texts: DataFrame, sketches: DataFrame,
               common: list[tuple[int, float]]) -> DataFrame:
    """Verified links ``a`` > ``b`` between documents and the leaders of their buckets, and of
    the smaller buckets of those that differ from the leader.

    ``sketches`` holds one document per distinct text.
    """
    members = buckets
    links = None
    for level in range(EXTRA_SAMPLES + 1):
        pairs = (members.filter("doc_id != leader")
                 .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
        checked = cut_lineage(compare(pairs, texts, common))
        found = checked.filter("alike").select("a", "b")
        links = found if links is None else links.union(found)
        if level == EXTRA_SAMPLES:
            break
        different = checked.filter("not alike").select(
            F.col("a").alias("doc_id"), F.col("b").alias("leader"))
        further = sketches.select("doc_id", F.get("extras", F.lit(level)).alias("sample"))
        rest = members.join(different, ["doc_id", "leader"], "left_semi").join(further, "doc_id")
        members = _crowded(rest.select(F.xxhash64("key", "sample").alias("key"), "doc_id"))
        if members.isEmpty():
            break
    return links


def connected_classes(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest linked id) of every linked document.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest of them. The links shrink to stars in a logarithmic
    number of rounds and are never collected.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (both.filter("b > a").join(least, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        stars = cut_lineage(
            smaller.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b"))).distinct())
        # A star forest: every node has one smaller neighbour, which has none itself.
        settled = (stars.groupBy("a").count().filter("count > 1").isEmpty()
                   and stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty())
        edges = stars
        if settled:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document.

    Documents are in one class when a chain of links joins them; a link is an equal text or a
    weighted Jaccard similarity of at least 0.8 over five-word shingles. The class id is its
    smallest document id. Reads ``doc_id`` (long) and the whole ``text``. A NULL text is in a
    class of its own; equal texts without words form a class; rows with a repeated id share
    its class, and every input row gives one output row.
    """
    # The smallest id stands for all equal texts.
    copies = cut_lineage(text_copies(docs))
    common = common_shingles(docs, copies)
    sketches = cut_lineage(sketch(docs, common).join(
        copies.filter("doc_id = chosen").select("doc_id").distinct(), "doc_id", "left_semi"))
    buckets = _crowded(sketches.select(F.explode("bands").alias("key"), "doc_id"))
    texts = cut_lineage(docs.select("doc_id", "text").join(
        buckets.select("doc_id").distinct(), "doc_id", "left_semi"))
    classes = connected_classes(find_links(buckets, texts, sketches, common))
    more = remaining_links(buckets, texts, classes, common)
    if more is not None and not more.isEmpty():
        classes = connected_classes(more.union(classes.select("doc_id", "class_id")))
    found = copies.join(classes.withColumnRenamed("doc_id", "chosen"), "chosen", "left")
    return found.select("doc_id", F.coalesce("class_id", "chosen", "doc_id").alias("class_id"))
