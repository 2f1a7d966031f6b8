"""Operators that compare rows with each other, and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimslake.llm import near_duplicates, vector_search

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in row] for row in rng.integers(-5, 6, (300, 8))]
    vectors[10] = vectors[20] = vectors[30]  # ties
    rows = [(n, vector) for n, vector in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (None, vectors[0]), (903, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(5)
    found = {}
    for row in vector_search.top_matches(table.filter("vec_id % 20 = 0"), table, k=7).collect():
        found.setdefault(row.query_id, {})[row.rank] = (row.vec_id, row.score)
    for query in range(0, 300, 20):
        scores = sorted((-int(np.dot(vectors[query], other)), n) for n, other in rows if n != query)[:7]
        assert found.pop(query) == {rank: (n, -score) for rank, (score, n) in enumerate(scores, 1)}
    assert not found
    assert vector_search.top_matches(table.limit(0), table.limit(0)).count() == 0


def sampled_words(rng, count):
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


@pytest.fixture(scope="module")
def versions():
    """Made-up texts: versions of some texts with a few words changed, and unrelated ones
    that share one long passage."""
    rng, texts = random.Random(7), []
    passage = sampled_words(rng, 60)
    for group in range(12):
        words = sampled_words(rng, 150)
        texts.append(" ".join(words))
        for _ in range(group % 4 * 3):
            changed = list(words)
            for place in rng.sample(range(150), 2):
                changed[place] = "changed" + str(rng.randrange(10 ** 6))
            texts.append(" ".join(changed))
    texts += [" ".join(sampled_words(rng, 120) + passage) for _ in range(30)]
    return texts + [texts[0], None, None, "", "", "only three words", "only three words"]


def test_classes_equal_brute_force(spark, versions):
    docs = spark.createDataFrame([(n, text, 0) for n, text in enumerate(versions)],
                                 "doc_id long, text string, class_id int").repartition(4)
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}
    weights = near_duplicates.slot_weights(near_duplicates.common_shingles(docs))
    bags = [near_duplicates.weighted_shingles(text, weights) for text in versions]
    classes = list(range(len(versions)))
    for one in range(len(versions)):
        for two in range(one):
            alike = versions[one] is not None and versions[one] == versions[two]
            if alike or near_duplicates.weighted_jaccard(bags[one], bags[two]) >= near_duplicates.SIMILARITY:
                low, high = sorted((classes[one], classes[two]))
                classes = [low if own == high else own for own in classes]
    assert found == dict(enumerate(classes))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_revisions_that_share_a_template_are_linked(spark, monkeypatch):
    """Made-up texts around one passage, each with two revisions: the second is similar to the
    first, but not to the text itself. As in a large corpus, no wording is common."""
    monkeypatch.setattr(near_duplicates, "common_shingles", lambda *_: [])
    template, rows = sampled_words(random.Random(11), 100), []
    for n in range(0, 900, 3):
        own = [f"own{n}x{place}" for place in range(120)]
        rows += [(n + step, " ".join(own[18 * step:50] + template + own[50:80 + 18 * step])) for step in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}
    weights, bands = near_duplicates.slot_weights([]), []
    for _, text in rows:
        bag = near_duplicates.weighted_shingles(text, weights)
        samples = near_duplicates.draw_samples(*bag, near_duplicates.BANDS * near_duplicates.BAND_SAMPLES)
        bands.append(set(near_duplicates.band_keys(samples)))
    # Similar texts that meet in a bucket are linked; very few do not meet.
    met = [(n, n + 1) for n in range(899) if n % 3 < 2 and bands[n] & bands[n + 1]]
    assert len(met) > 590 and [pair for pair in met if found[pair[0]] != found[pair[1]]] == []
    assert all(found[n] // 3 == n // 3 for n in range(900))


def test_document_frequencies_do_not_depend_on_the_layout(spark):
    """Made-up texts of which a third share a passage, each with an exact copy."""
    rng = random.Random(12)
    passage = sampled_words(rng, 60)
    texts = [" ".join(sampled_words(rng, 40) + passage * (n % 3 == 0)) for n in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)) + [(0, texts[0])], "doc_id long, text string")
    expected = np.zeros(1 << near_duplicates.SLOT_BITS, int)
    for text in texts:
        expected[np.unique(near_duplicates.slots(near_duplicates.shingles(text)))] += 1
    common = [(int(slot), expected[slot] / 300) for slot in np.flatnonzero(expected >= 3)]
    for partitions in (1, 7, 60):
        assert near_duplicates.common_shingles(docs.repartition(partitions)) == common


def test_samples_agree_as_often_as_the_bags_are_similar():
    rng = np.random.default_rng(1)
    hashes = np.sort(rng.integers(0, 2 ** 63, 300).astype(np.uint64))
    one, two = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    same = near_duplicates.draw_samples(hashes, one, 3000) == near_duplicates.draw_samples(hashes, two, 3000)
    assert abs(same.mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.04


def test_classes_of_long_chains(spark):
    links = [(n + 1, n) for n in range(40)] + [(100, 60), (100, 70), (200, 100), (200, 300)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {row.doc_id: row.class_id for row in near_duplicates.connected_classes(table).collect()}
    assert found == {**{n: 0 for n in range(1, 41)}, **{n: 60 for n in (70, 100, 200, 300)}}


def test_pipeline_stages_keep_columns_and_take_effect(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").selectExpr("*", "1 as kept", "'x' as row")
    clean = corpus_pipeline.clean_lines(spark, docs, SMALL)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()
    known = corpus_pipeline.identify_language(spark, clean, SMALL)
    single = corpus_pipeline.drop_near_duplicates(spark, known, SMALL)
    assert single.schema.names == docs.columns and single.count() < known.count()
    # The credential is made up for this test.
    leaky = single.limit(1).withColumn("text", F.lit("my password = made-up-123 stays here"))
    masked = corpus_pipeline.mask_secrets(spark, single.union(leaky), SMALL)
    assert masked.count() == single.count() + 1 and masked.columns == docs.columns
    assert masked.filter("text = 'my [secret] stays here'").count() == 1
    assert masked.filter("n_chars != length(text)").count() == 0


def test_pipeline_packs_what_is_left(spark):
    pieces = corpus_pipeline.run(spark, SMALL)
    assert pieces.select("doc_id").distinct().count() > 50
    assert corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{SMALL}/documents.parquet").limit(0), SMALL).count() == 0
