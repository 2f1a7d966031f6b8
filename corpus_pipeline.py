"""A document corpus made ready for training, stage by stage.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last one returns packed pieces. ``run`` stores each result, so that a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimslake.llm import (language_id, near_duplicates, packing, quality, queries,
                            secret_spans)
from claimslake.llm.texts import shared_folder


def _set_aside(docs: DataFrame) -> DataFrame:
    """The text beside one column ``row`` with everything else, whatever its names."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("text", F.struct(*others).alias("row"))


def _restore(changed: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, those in ``new`` replaced."""
    columns = {name: F.col("row").getField(name) for name in docs.columns if name != "text"}
    columns = {**columns, "text": F.col("text"), **new}
    return changed.select(*(columns[name].cast(docs.schema[name].dataType).alias(name)
                            for name in docs.columns))


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that the quality rules reject."""
    judged = quality.apply_rules(_set_aside(docs), carry=("row",)).filter("kept")
    return _restore(judged, docs, text=F.col("cleaned"), n_chars=F.length("cleaned"))


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Set every document's language from its text; drop those without a language."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify(_set_aside(docs), profiles, carry=("row", "text"))
    known = found.filter(F.col("lang_pred") != language_id.UNDETERMINED)
    return _restore(known, docs, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    copies = classes.filter("doc_id != class_id").select("doc_id").distinct()
    # Rows that repeat an id are of one class, too.
    repeated = F.row_number().over(Window.partitionBy("doc_id").orderBy("text")) > 1
    kept = (docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
            .join(copies, "doc_id", "left_anti")
            .withColumn("repeated", F.col("doc_id").isNotNull() & repeated))
    return kept.filter("not repeated").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    field = secret_spans.fit_field(docs)
    scanned = secret_spans.scan_secrets(_set_aside(docs), field, carry=("row",))
    return _restore(scanned, docs, text=F.col("masked"), n_chars=F.length("masked"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.VOCABULARY))


STAGES = [
    ("quality rules", clean_lines),
    ("language ID", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``source_dir``; return the last result."""
    folder = shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
