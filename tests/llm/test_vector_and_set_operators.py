"""Hard negatives, whitening and the similarity join, against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimslake.llm import hard_negatives, jaccard_join, queries, skew, whitening


def expected_negatives(rows, anchors, positives=5, negatives=3):
    """Straight from the definition, for distinct ids."""
    result = set()
    for anchor in anchors:
        label, vector = rows[anchor]
        scored = sorted((-int(np.dot(vector, other)), n, own) for n, (own, other) in rows.items() if n != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            hard = [(n, other) for other, n, own in scored if own != label
                    and -50 * score <= -100 * other <= -95 * score][:negatives]
            result |= {(anchor, positive, rank, n, -score, -other) for rank, (n, other) in enumerate(hard, 1)}
    return result


@pytest.mark.parametrize("spread", [3, 40])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 4)
    rng = np.random.default_rng(spread)
    # A small spread gives many ties, negative scores and equal windows; label 0 is frequent.
    vectors = rng.integers(-spread, spread + 1, (400, 6)).tolist()
    vectors[7] = vectors[14] = vectors[100]
    rows = {n: (int(max(0, rng.integers(-3, 4))), vector) for n, vector in enumerate(vectors)}
    listed = [(n, label, [float(x) for x in vector], "x") for n, (label, vector) in rows.items()]
    odd = [(1000, None, [1.0] * 6, "x"), (None, 0, [1.0] * 6, "x"), (1050, 0, None, "x"), (1100, 1, [1.0], "x"),
           (1150, 1, [1.0] * 5 + [float("inf")], "x"), (1200, 1, [1.0] * 5 + [None], "x")]
    table = spark.createDataFrame(listed + odd + listed[:60], "vec_id long, label int, vector array<double>, "
                                  "limits string").repartition(5)
    found = hard_negatives.mine_hard_negatives(table, "vec_id % 50 = 0").drop("label").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == expected_negatives(rows, range(0, 400, 50))
    assert hard_negatives.mine_hard_negatives(table.limit(0), "true").count() == 0


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_equals_numpy(spark, count_copies):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (120, 5)) * [9, 5, 3, 2, 1]
    vectors[40:80] = vectors[0]
    rows = [(n, [int(x) for x in row], 1) for n, row in enumerate(vectors)]
    odd = [(500, None, 1), (501, [1, None, 1, 1, 1], 1), (502, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, width int").repartition(4)
    found = {(row.vec_id, row.component): row for row in
             whitening.whiten_vectors(table, 3, count_copies).collect()}
    assert len(found) == 360
    fit = vectors if count_copies else np.unique(vectors, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for component in (1, 2, 3):
        value, direction = values[-component], directions[:, -component]
        expected = (vectors - fit.mean(axis=0)) @ direction / np.sqrt(value)
        whitened = np.array([found[n, component].whitened for n in range(120)])
        assert min(np.abs(whitened - expected).max(), np.abs(whitened + expected).max()) < 1e-9
        assert found[0, component].explained == pytest.approx(value / values.sum())
    deviations = ((len(fit) * vectors - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [found[n, 1].deviation for n in range(120)] == deviations.tolist()
    assert {row.n for row in found.values()} == {len(fit)}
    assert max(row.identity_error for row in found.values()) < 1e-9


def test_whitening_without_variance_and_of_other_lengths(spark):
    table = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [3, 4]), (2, [1, 0, 0]), (3, [3, 0, 0])],
                                  "vec_id long, vector array<long>")
    found = whitening.whiten_vectors(table).collect()
    flat = [row for row in found if row.vec_id in (None, 1)]
    assert len(flat) == 6 and all(row.whitened is None and row.explained == 0 and row.deviation == 0 for row in flat)
    varying = {row.vec_id: row for row in found if row.vec_id in (2, 3) and row.component == 1}
    assert {n: row.whitened for n, row in varying.items()} == {2: -1.0, 3: 1.0}
    assert whitening.whiten_vectors(table.limit(0)).count() == 0


def test_frequent_keys_are_joined_in_place(spark, monkeypatch):
    monkeypatch.setattr(skew, "FREQUENT_ROWS", 10)
    rows = spark.range(100).select("id", F.when(F.col("id") < 60, 0).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("rows"), F.max("id").alias("last"))
    found = skew.join_to_groups(rows, groups, "key", "rows")
    assert {(row.id, row.last) for row in found.collect()} == {(n, 59 if n < 60 else n) for n in range(100)}
    assert found.count() == 100 and found.columns == ["key", "id", "last"]


def plain_shingles(text):
    """Distinct four-word runs as tuples of words."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [word for word in re.split("[\x20\x09-\x0D]+", lowered) if word]
    return {tuple(words[n:n + 4]) for n in range(max(1, len(words) - 3))} if words else set()


def expected_components(texts):
    sets, found = [plain_shingles(text) for text in texts], list(range(len(texts)))
    for one, two in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[one] & sets[two])
        if shared and 100 * shared >= 85 * len(sets[one] | sets[two]):
            low, high = sorted((found[one], found[two]))
            found = [low if own == high else own for own in found]
    return {n: (len(own), component) for n, (own, component) in enumerate(zip(sets, found))}


def made_up_texts():
    """Chains of revisions, near copies of one long text, texts that share a passage, and odd
    ones; all invented for the test."""
    rng = random.Random(2)

    def words(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    texts, common = [], words(100)
    for _ in range(10):
        text = words(rng.choice([5, 30, 90, 200]))
        for _ in range(12):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = f"new{rng.randrange(10 ** 6)}"
    for _ in range(150):
        changed = list(common)
        changed[rng.randrange(100)] = f"new{rng.randrange(10 ** 6)}"
        texts.append(" ".join(changed))
    texts += [" ".join(common + words(rng.choice([5, 17, 18, 19, 60]))) for _ in range(40)]
    texts += [None, None, "", " \n\t ", "two words", "Two\x0bWORDS", "two words", "É é é é é", "é é é é é",
              "a b c d", "A B C D", "long " * 30_000]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("group_sets", [3, 64])
def test_similar_components_equal_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr(jaccard_join, "GROUP_SETS", group_sets)
    monkeypatch.setattr(jaccard_join, "QUERIES_PER_GROUP", 5)
    texts = made_up_texts()
    docs = spark.createDataFrame([(n, text, "x", 0) for n, text in enumerate(texts)],
                                 "doc_id long, text string, copy string, size int").repartition(6)
    found = {row.doc_id: (row.n_shingles, row.component_id)
             for row in jaccard_join.similar_components(docs).collect()}
    assert found == expected_components(texts)


def test_similar_components_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (5, "v w x y z"), (9, "v w x y z"),
                                  (None, "a b c d e"), (3, None)], "doc_id long, text string")
    found = sorted(jaccard_join.similar_components(docs).collect(), key=str)
    assert [(row.doc_id, row.n_shingles, row.component_id) for row in found] == [
        (3, 0, 3), (5, 2, 5), (5, 2, 5), (5, 2, 5), (9, 2, 5), (None, 2, None)]
    assert jaccard_join.similar_components(docs.limit(0)).count() == 0


def test_queries_over_a_folder_of_vectors(spark, tmp_path):
    """Components are scaled and rounded down, and every seventh label is moved on."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(210, 4)).astype(np.float32)
    rows = [(n, [float(x) for x in vector], n % 3) for n, vector in enumerate(vectors)]
    spark.createDataFrame(rows + [(300, None, 1), (350, [0.5] * 4, None)],
                          "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    labelled = {n: ((n % 3 + (n % 7 == 0)) % 10, whole[n].tolist()) for n in range(210)}
    found = queries.mined_negatives(spark, str(tmp_path)).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    assert set(map(tuple, found.collect())) == expected_negatives(labelled, range(0, 210, 50))
    sums = whole.sum(axis=0) + 128
    deviations = {row.vec_id: row.deviation for row in queries.whitened_vectors(spark, str(tmp_path)).collect()}
    assert deviations == {n: int(((211 * np.array(x) - sums) ** 2).sum()) for n, x in
                          [*enumerate(whole), (350, [128] * 4)]}
