"""Prepares a corpus for training: each stage takes the documents that the stage before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm import decontamination, language_id, mixing, near_duplicates, personal_data
from callwise.llm.tables import stored
from callwise.sources.tables import read_table

#: A text that scores lower for every language is not prose in any of them.
LEAST_LANGUAGE_SCORE = 0.3
#: Nor is a text whose letter sequences the model hardly knows: labelled texts reach 0.6 and more.
LEAST_KNOWN_SHARE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts in no known language, and fills in missing languages."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.predict(F.col("text"), model))
    known = (F.col("_found.score") >= LEAST_LANGUAGE_SCORE) & (F.col("_found.known") >= LEAST_KNOWN_SHARE)
    kept = found.where((F.col("_found.lang") != language_id.UNKNOWN) & known)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; rows without an id stay."""
    extra = near_duplicates.duplicate_classes(docs).where("id <> class_id").select(F.col("id").alias("doc_id"))
    return docs.join(stored(extra, "extra-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item; rows without an id stay."""
    found = decontamination.overlaps(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(stored(found.select(F.col("id").alias("doc_id")), "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts and counts their characters anew."""
    return personal_data.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its place in a stream that mixes the sources by the square root of their sizes."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of a folder of tables after all stages, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
