"""Exact similarity join of texts, as sets of word n-grams, by a token-group matrix.

Similar sets are packed into small groups, and each group keeps the union of its members'
tokens. What a set shares with the union bounds what it shares with any member, so a group is
opened, and its members are compared, only where that bound reaches the required overlap.

Which groups a set has to be held against follows from its rarest tokens: of two similar sets,
the larger one's rarest 15 % and the smaller one's rarest 8 % have a token in common. Only sets
that no chain of links joins yet are held against each other, so a large group of copies is
never expanded into its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimslake.llm.array_sums import sum_arrays
from claimslake.llm.near_duplicates import connected_classes, mix
from claimslake.llm.texts import map_rows, python_rows, record_batch, store

SHINGLE_WORDS = 4
#: Least similarity of linked sets, in percent.
PERCENT = 85
#: Largest number of sets in a group, and of their tokens together, unless it is one set.
GROUP_SETS, GROUP_TOKENS = 64, 1 << 17
#: Sets handed on from a full group to the next, so that large groups of copies link up.
CARRIED_SETS, CARRIED_TOKENS = 4, 1 << 14
#: Token frequencies are counted in this many hashed slots. They only order the tokens.
SLOT_BITS = 20
#: Sets held against one copy of a group.
QUERIES_PER_GROUP = 1024
#: Groups per token up to which sets are held against all of them at once.
FEW_GROUPS = 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
GROUPED = "doc_id long, n_shingles long, leader long, group long, short int, tokens array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes, ascending, of all runs of four words. A shorter text is one run.
    Words are parted by ASCII white space; the letters A to Z count as lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    length = min(SHINGLE_WORDS, len(words))
    count = len(words) - length + 1
    joined = np.full(count, length, np.uint64)
    for place in range(length):
        joined *= _STEP
        joined += hashes[place:place + count]
    joined = np.sort(mix(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]


def slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts have a token in each slot, and the number of texts."""
    def count(batches):
        totals, texts = np.zeros(1 << SLOT_BITS, np.int64), 0
        for rows in python_rows(batches):
            for text, in rows:
                totals[slots(shingle_set(text))] += 1  # once per slot
            texts += len(rows)
        return {0: totals, 1: np.array([texts])}

    found = sum_arrays(docs.select("text"), count, np.int64)
    return found.get(0, np.zeros(1 << SLOT_BITS, np.int64)), int(found.get(1, [0])[0])


def rare_tokens(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The set's rarest tokens, rarest first, that a similar set of at most its size must
    share one of, and how many of them do for similar sets of at least its size."""
    size = len(tokens)
    # Shared are at least 85 % of the larger set, and 170/185 of the smaller one.
    long = size - -(-PERCENT * size // 100) + 1
    short = size - -(-2 * PERCENT * size // (100 + PERCENT)) + 1
    return tokens[np.argsort(counts[slots(tokens)], kind="stable")[:long]], short


class TokenGroup:
    """Some sets as a matrix over the union of their tokens."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        self.union, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.matrix = np.zeros((len(sets), len(self.union)), np.float32)
        self.matrix[np.repeat(np.arange(len(sets)), self.sizes), places] = 1

    def _alike(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 100 * shared >= PERCENT * (self.sizes + sizes - shared)

    def leaders(self) -> np.ndarray:
        """For every set, the place of the first one that a chain of links leads to."""
        shared = np.rint(self.matrix @ self.matrix.T).astype(np.int64)
        alike = self._alike(shared, self.sizes[:, None])
        found = np.arange(len(self.sizes))
        while True:
            better = np.where(alike, found, len(found)).min(axis=1)
            if (better == found).all():
                return found
            found = better

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        """Places of the sets that are similar to the given one."""
        places = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        places = places[self.union[places] == tokens]
        if 100 * len(places) < PERCENT * len(tokens):
            return np.empty(0, np.int64)
        shared = np.rint(self.matrix[:, places].sum(axis=1)).astype(np.int64)
        return np.flatnonzero(self._alike(shared, len(tokens)))


def group_similar(docs: DataFrame, counts: np.ndarray, total: int) -> DataFrame:
    """Pack sets with the same smallest hash into groups and link those within a group.

    One row per document: ``n_shingles``, ``leader`` (a document that links lead to, or
    itself), and, for one document per distinct set and task, its ``group`` and rarest
    ``tokens``, of which the first ``short`` do for larger sets.
    """
    schema = StructType.fromDDL(GROUPED)
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2 ** 31 - 1).astype(np.int32))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def signature(doc_id, text):
        tokens = shingle_set(text)
        if not len(tokens):
            return None, None, None, None
        first, second = tokens[0], mix(tokens * _STEP).min()
        # The smallest hash of a large group of copies is frequent: its sets go to several tasks.
        tasks = 1 + 2 * parts * int(shared.value[slots(tokens[0])]) // total
        part = first + np.uint64((doc_id or 0) % tasks)
        return *(int(value.astype(np.int64)) for value in (part, first, second)), hashlib.md5(tokens).digest()

    def group(batches):
        carried, members, found, last, size, least = [], [], [], None, 0, None

        def close():
            nonlocal carried
            both = carried + members
            leaders = TokenGroup([tokens for _, tokens in both]).leaders() if len(both) > 1 else np.zeros(1, int)
            rows = []
            for (doc_id, tokens), leader in zip(members, leaders[len(carried):]):
                rare, short = rare_tokens(tokens, shared.value)
                rows.append((doc_id, len(tokens), both[leader][0], members[0][0], short,
                             rare.astype(np.int64)))
            # The leaders of the most sets are handed on.
            heads, times = np.unique(leaders, return_counts=True)
            carried = [both[place] for place in heads[np.argsort(-times, kind="stable")][:CARRIED_SETS]
                       if len(both[place][1]) <= CARRIED_TOKENS]
            return rows

        for rows in python_rows(batches):
            for doc_id, text, copy in rows:
                if doc_id is None or copy is None:
                    found.append((doc_id, len(shingle_set(text)), doc_id, None, None, None))
                elif last and last[0] == copy:
                    found.append((doc_id, last[2], last[1], None, None, None))
                else:
                    tokens = shingle_set(text)
                    full = len(members) == GROUP_SETS or size + len(tokens) > GROUP_TOKENS
                    if members and (full or tokens[0] != least):
                        found += close()
                        members, size = [], 0
                    if tokens[0] != least:
                        carried, least = [], tokens[0]
                    members.append((doc_id, tokens))
                    size += len(tokens)
                    last = (copy, doc_id, len(tokens))
            if found:
                yield record_batch(found, arrow)
                found = []
        if members:
            yield record_batch(close(), arrow)

    signed = map_rows(docs, ["doc_id", "text"], "part long, first long, second long, copy binary",
                      lambda: signature, carry=("doc_id", "text"))
    # Similar sets mostly have the same smallest hashes.
    return (signed.repartition("part").sortWithinPartitions("first", "second", "copy", "doc_id")
            .select("doc_id", "text", "copy").mapInArrow(group, schema))


def open_groups(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between sets and members of the groups that they are held against.

    ``pairs`` has ``doc_id`` and ``group``; ``sets`` has ``doc_id``, ``group`` and ``class_id``.
    A group that many sets are held against is copied, so that its work spreads over tasks.
    """
    schema = StructType.fromDDL("a long, b long")
    arrow = to_arrow_schema(schema)
    copies = pairs.groupBy("group").agg(F.ceil(F.count("*") / QUERIES_PER_GROUP).cast("int").alias("copies"))
    members = sets.join(copies, "group").select(
        "doc_id", "group", F.explode(F.sequence(F.lit(1), "copies")).alias("part"), F.lit(0).alias("asks"))
    asking = pairs.join(copies, "group").select(
        "doc_id", "group", (F.pmod(F.xxhash64("doc_id"), "copies") + 1).cast("int").alias("part"),
        F.lit(1).alias("asks"))
    needed = store(members.union(asking).join(sets.select("doc_id", "class_id"), "doc_id"), "compared-sets")
    # The same plan at every size: the sets of a large corpus do not fit in a broadcast.
    rows = docs.join(needed.hint("merge"), "doc_id").select("group", "part", "asks", "doc_id", "class_id", "text")

    def compare(batches):
        key, members, group = None, [], None
        for rows in python_rows(batches):
            links = []
            for number, part, asks, doc_id, class_id, text in rows:
                if (number, part) != key:
                    key, members, group = (number, part), [], None
                tokens = shingle_set(text)
                if not asks:
                    members.append((doc_id, class_id, tokens))
                    continue
                group = group or TokenGroup([tokens for *_, tokens in members])
                # One link per class does.
                found = {members[place][1]: members[place][0] for place in group.similar(tokens)}
                links += [(doc_id, other) for own, other in found.items() if own != class_id]
            yield record_batch(links, arrow)

    return (rows.repartition("group", "part").sortWithinPartitions("group", "part", "asks")
            .mapInArrow(compare, schema))


def _shared(entries: DataFrame) -> DataFrame:
    """The entries of tokens that are found in two classes or more."""
    token = Window.partitionBy("token")
    return (entries.withColumn("least", F.min("class_id").over(token))
            .withColumn("most", F.max("class_id").over(token)).filter("least < most").drop("least", "most"))


def _between_classes(entries: DataFrame, classes: DataFrame) -> DataFrame:
    """The entries of tokens between classes as they are known now, with their ``class_id``."""
    known = entries.join(classes, "doc_id", "left")
    return _shared(known.withColumn("class_id", F.coalesce("class_id", "doc_id")))


def _is_crowded(entries: DataFrame) -> bool:
    """Whether a set's token is found in more than ``FEW_GROUPS`` groups on average."""
    tokens = entries.groupBy("token").agg(
        F.count("*").alias("sets"), F.count_distinct(F.when(F.col("short"), F.col("group"))).alias("groups"))
    pairs, sets = tokens.agg(F.sum(F.col("sets") * F.col("groups")), F.sum("sets")).first()
    return (pairs or 0) > FEW_GROUPS * (sets or 0)


def held_against(entries: DataFrame, one_group: bool) -> DataFrame:
    """Every set (``doc_id``) with each ``group`` that can hold a similar one of at most its
    size and of another class; with ``one_group`` only the largest such group of each token.

    At the rarest token that two sets share, what is left of both must suffice for the overlap.
    """
    groups = entries.filter("short").groupBy("token", "group").agg(
        F.count("*").alias("sets"), F.min("size").alias("least"), F.max("size").alias("most"),
        F.max(F.col("size") - F.col("place")).alias("left"), F.min("class_id").alias("low"),
        F.max("class_id").alias("high"))
    if one_group:
        groups = groups.groupBy("token").agg(F.max(F.struct(
            "sets", "group", "least", "most", "left", "low", "high")).alias("largest")).select("token", "largest.*")
    own_left = F.col("size") - F.col("place")
    # In hundredths, so that the comparison is exact.
    smaller = F.greatest(F.col("least") * 100, F.col("size") * PERCENT)
    return (entries.select("token", "doc_id", "size", "place", "class_id").join(groups, "token")
            .filter((F.col("least") <= F.col("size")) & (F.col("size") * PERCENT <= F.col("most") * 100)
                    & (F.least(own_left, "left") * (100 + PERCENT) * 100
                       >= (F.col("size") * 100 + smaller) * PERCENT)
                    & ((F.col("low") != F.col("class_id")) | (F.col("high") != F.col("class_id"))))
            .select("doc_id", "group").distinct())


def similar_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds the distinct runs of four words of its whole text; a shorter text is
    one run. Two documents are linked if their sets have a Jaccard similarity of 0.85 or more;
    the component is the smallest id that a chain of links leads to. The answer is exact, but
    for collisions of 64-bit hashes.

    Reads ``doc_id`` (long) and ``text``. A text that is NULL or has no words has an empty set
    and is linked with nothing. Rows with equal ids share a component; rows with a NULL id take
    no part in links and have a NULL component. Every input row gives one output row.
    """
    docs = docs.select("doc_id", "text")
    grouped = store(group_similar(docs, *slot_counts(docs)), "similar-sets")
    links = grouped.filter("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    classes = connected_classes(links)
    # Most tokens belong to one set, or to sets of one leader. They are left out first, on rows
    # that hold little else.
    entries = grouped.select("doc_id", F.col("leader").alias("class_id"),
                             F.posexplode("tokens").alias("place", "token"))
    about = grouped.filter("group is not null").select(
        "doc_id", "group", F.col("n_shingles").alias("size"), F.col("short").alias("shorter"))
    entries = store(_shared(entries).drop("class_id").join(about, "doc_id")
                    .withColumn("short", F.col("place") < F.col("shorter")).drop("shorter"), "token-groups")
    sets = entries.select("doc_id", "group").distinct()
    # Where tokens have many groups, one group per token joins what is left of large classes; the
    # rest is then few pairs.
    for one_group in ([True, False] if _is_crowded(_between_classes(entries, classes)) else [False]):
        pairs = store(held_against(_between_classes(entries, classes), one_group), "held-against")
        known = sets.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
        found = store(open_groups(pairs, known, docs), "links")
        if not found.isEmpty():
            classes = connected_classes(found.union(classes.select("doc_id", "class_id")))
    return grouped.join(classes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))
