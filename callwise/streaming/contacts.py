"""Incremental conversion tables over a stream of contact records with late corrections.

Records arrive as files in a landing folder. A streaming aggregate by contact_id
keeps the versions of each contact in the checkpointed state store; a record
with a later loaded_at retracts the previous version's contribution and adds its own,
and exact repeats or older versions change nothing. The emitted change rows are summed
per micro-batch and appended to a change table with the micro-batch id; a batch replayed
after a restart appends identical rows, which readers drop by (batch id, key), so a restart
neither loses nor double counts and nothing written earlier is deleted. After every
micro-batch the current tables are recomputed from the change table and appended as a
snapshot tagged with the batch id; readers take the latest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions.columns import label_from, ratio
from callwise.sources.contacts import CONTACT_LOG_SCHEMA


def contact_versions(records: DataFrame) -> DataFrame:
    """Every version of a contact so far, each with the time of the micro-batch that brought it.

    A contact comes a few times at most, so its state stays small."""
    version = F.struct(
        "loaded_at",
        "campaign_id",
        F.date_trunc("month", F.col("contact_ts")).alias("contact_month"),
        F.col("campaign").alias("calls"),
        label_from("y").cast("long").alias("yes"),
    )
    arrival = F.struct(F.current_timestamp().alias("arrived"), version.alias("version"))
    return records.select("contact_id", arrival.alias("arrival")).groupBy("contact_id").agg(F.collect_set("arrival").alias("versions"))


def contact_changes(versions: DataFrame) -> DataFrame:
    """Change rows (+1 for a new version, -1 retracting the one it replaces) of the contacts of one micro-batch."""
    last = F.array_max(F.col("versions.arrived"))
    timed = versions.select("contact_id", "versions", last.alias("_last"))
    before = F.filter("versions", lambda v: v["arrived"] < F.col("_last"))
    both = timed.select("contact_id", F.array_max(F.col("versions.version")).alias("new"), F.array_max(F.transform(before, lambda v: v["version"])).alias("old"))
    later = both.where(F.col("old").isNull() | (F.col("new.loaded_at") > F.col("old.loaded_at")))
    signed = F.array(*[F.struct(F.col(c).alias("version"), F.lit(n).cast("long").alias("d_rows")) for c, n in (("new", 1), ("old", -1))])
    rows = later.select("contact_id", F.inline(signed)).where(F.col("version").isNotNull())
    return rows.select(
        "contact_id", "version.campaign_id", "version.contact_month", "version.calls", "d_rows", (F.col("d_rows") * F.col("version.yes")).alias("d_yes")
    )


def response_curve_from_changes(changes: DataFrame, min_support: int = 10) -> DataFrame:
    agg = changes.groupBy("calls").agg(F.sum("d_rows").alias("total"), F.sum("d_yes").alias("yes_count"))
    return agg.where((F.col("total") >= min_support) & F.col("calls").isNotNull()).select(
        F.col("calls").cast("int"),
        F.col("total").cast("bigint"),
        F.col("yes_count").cast("bigint"),
        ratio(F.col("yes_count"), F.col("total")).alias("conversion_rate"),
    )


def campaign_conversion_from_changes(changes: DataFrame) -> DataFrame:
    agg = changes.groupBy("campaign_id", "contact_month").agg(
        F.sum("d_rows").alias("contacts"), F.sum("d_yes").alias("conversions")
    )
    return agg.where(F.col("contacts") > 0).select(
        "campaign_id",
        "contact_month",
        F.col("contacts").cast("bigint"),
        F.col("conversions").cast("bigint"),
        ratio(F.col("conversions"), F.col("contacts")).alias("conversion_rate"),
    )


def start_contact_tables(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_trigger: int = 1
):
    """Start the stream; returns the running query. Tables under ``out_dir``: ``changes``
    (per batch id), and snapshots of ``response_curve`` and ``campaign_conversion`` (read
    them with :func:`latest_snapshot`)."""
    records = (
        spark.readStream.schema(CONTACT_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        summed = contact_changes(batch).groupBy("campaign_id", "contact_month", "calls").agg(
            F.sum("d_rows").alias("d_rows"), F.sum("d_yes").alias("d_yes")
        )
        summed.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/changes")
        all_changes = read_changes(session, out_dir)
        for name, table in (
            ("response_curve", response_curve_from_changes(all_changes)),
            ("campaign_conversion", campaign_conversion_from_changes(all_changes)),
        ):
            table.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out_dir}/{name}")

    return (
        contact_versions(records).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .start()
    )


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The change table without rows a replayed micro-batch appended twice."""
    return spark.read.parquet(f"{out_dir}/changes").dropDuplicates(["batch_id", "campaign_id", "contact_month", "calls"])


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the most recent snapshot of a table the stream keeps current."""
    snaps = spark.read.parquet(path)
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id", "left_semi").drop("batch_id").dropDuplicates()


def run_until_idle(query) -> None:
    """Process everything in the landing folder, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
