"""The shared inputs of the jobs, built from a folder of tables.

``data_dir`` is the folder holding one ``<table>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions.columns import label_from
from callwise.presets import MODEL_INPUTS
from callwise.sources.contacts import CONTACT_LOG_SCHEMA, curated_contacts, read_curated
from callwise.sources.tables import read_table


def copy_setting(kind: str, data_dir: str) -> str:
    """Name of the session setting that holds the path of a stored copy, 'curated' or 'split', made from ``data_dir``."""
    return f"callwise.{kind}.{data_dir.rstrip('/')}"


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated contacts: per contact_id the stored row with the greatest loaded_at.

    Reads the durable curated table when the session names one for this folder, else curates the raw log.
    """
    path = spark.conf.get(copy_setting("curated", data_dir), None)
    if path:
        return read_curated(spark, path).select(*CONTACT_LOG_SCHEMA.fieldNames())
    return curated_contacts(spark, data_dir)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated contacts with ``label`` = 1 when y is exactly 'yes'."""
    return curated(spark, data_dir).withColumn("label", label_from("y"))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """contact_id, label and the 19 model inputs as stored (duration, y and the rest dropped)."""
    return labelled(spark, data_dir).select("contact_id", "label", *MODEL_INPUTS)


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model scores, one row per (contact_id, model), without labels.

    Hashing on contact_id first lets the de-duplication and the later join on contact_id
    share one shuffle (repeats are rare, so little is lost by not combining them map-side).
    """
    return read_table(spark, data_dir, "model_scores").repartition("contact_id").dropDuplicates(["contact_id", "model"])


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged scores joined to the curated label: model, model_version, contact_id, score, label.

    Both sides are shuffled on contact_id, the join key, which is unique per contact.
    """
    labels = labelled(spark, data_dir).select("contact_id", "label")
    return logged_scores(spark, data_dir).join(labels, on="contact_id", how="inner").select(
        "model", "model_version", "contact_id", F.col("score").cast("double").alias("score"), "label"
    )
