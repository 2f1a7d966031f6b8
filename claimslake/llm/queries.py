"""The operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, and works on the whole table. Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimslake.llm import (bpe, hard_negatives, jaccard_join, language_id, licenses,
                            near_duplicates, packing, quality, secret_spans, token_files, toxicity,
                            vector_search, whitening)
from claimslake.llm.texts import shared_folder

VOCABULARY, RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _whole_vectors(spark: SparkSession, source_dir: str, scale: int) -> DataFrame:
    """The embeddings without NULL or non-finite components, as ``vector``: every component
    times ``scale``, rounded down to a long."""
    return (spark.read.parquet(f"{source_dir}/embeddings.parquet")
            .filter(vector_search.is_usable("embedding"))
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches by inner product of every twentieth vector among all others, over
    components scaled to whole numbers."""
    vectors = (spark.read.parquet(f"{source_dir}/embeddings.parquet")
               .filter(vector_search.is_usable("embedding"))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)
                                             .cast("double")).alias("vector")))
    return vector_search.top_matches(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents, by a checksum of
    the id, is held out of learning and marked, so that accuracy can be measured on it."""
    docs = _documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return language_id.identify(docs, profiles).select("doc_id", held_out.alias("held_out"),
                                                       "lang_pred", "score")


def token_file_documents(spark: SparkSession, source_dir: str,
                         folder: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list them as the files hold them."""
    folder = folder or shared_folder(spark, "token-ids")
    parts = token_files.write_token_files(_documents(spark, source_dir),
                                          tokenizer_file(VOCABULARY), folder)
    return token_files.read_token_files(spark, parts)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probabilities of low quality and of toxicity for every document, and whether it is
    toxic. The chain predicts quality first, as abuse is worded differently in junk."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    docs = _documents(spark, source_dir)
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    scores = toxicity.score_documents(docs, chain)
    return scores.select("doc_id", (F.col("probabilities")[1] >= 0.5).alias("toxic"),
                         F.col("probabilities")[1].alias("toxic_score"),
                         F.col("probabilities")[0].alias("low_quality_score"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 1024 ids, with a
    checksum of its ids."""
    pieces = packing.pack_documents(_documents(spark, source_dir), tokenizer_file(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    return near_duplicates.near_duplicate_classes(_documents(spark, source_dir))


def _label_list(places: Column) -> Column:
    labels = F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"])))
    return F.array_join(labels, ",")


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that every document names: by plain phrases (their number, first and last
    place) and with those that the templates add."""
    found = licenses.scan_licenses(_documents(spark, source_dir))
    phrases = F.filter("places", lambda place: place["base"])
    starts = F.transform(phrases, lambda place: place["first"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _label_list(phrases).alias("base_labels"), _label_list(F.col("places")).alias("labels"),
        "score")


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file(RANKS)
    both = bpe.decode_documents(bpe.encode_documents(_documents(spark, source_dir), ranks), ranks)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per fixed pattern, and the places of all secrets, for every document."""
    docs = _documents(spark, source_dir)
    found = secret_spans.scan_secrets(docs, secret_spans.fit_field(docs))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"], span["end"])), ",")

    patterns = ("assign", "access", "hex")
    return found.select(
        "doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in patterns),
        F.sha2(listed(of_kind(*patterns)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    return quality.apply_rules(_documents(spark, source_dir)).drop("cleaned")


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, over components scaled to whole numbers. Every
    seventh vector takes the next label first, as wrong labels do in real collections."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _whole_vectors(spark, source_dir, 256).select(
        "vec_id", label.alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, "vec_id % 50 = 0")


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector along the four main components of all distinct ones, whitened, over
    components scaled to whole numbers."""
    return whitening.whiten_vectors(_whole_vectors(spark, source_dir, 256).select("vec_id", "vector"))


def similar_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of distinct four-word runs of every document, and the smallest id among the
    documents that chains of similar texts join it to."""
    return jaccard_join.similar_components(_documents(spark, source_dir))
