"""Validating and scoring prospect uploads as their lines arrive.

An upload's lines come in any order and over any number of deliveries; its receipt says how many there are.
Every micro-batch adds what arrived to tables of lines and receipts, and decides the touched uploads of which all
lines are there by now. Lines are kept by a hash of their upload, so that only the parts that hold touched
uploads are read again. All tables are only ever appended to, with the number of the micro-batch. An upload's
gate row is written last and makes its decision valid; a line that comes after the decision leads to a new one.
A micro-batch that is run again after a restart appends identical rows, which readers drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.operators import validation as V
from callwise.operators.scoring import Ensemble, blend_decisions
from callwise.presets import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS, SHOWN_ERRORS
from callwise.sources.prospects import PROSPECT_SCHEMA, clean_lines

CATS = [c for c in MODEL_INPUTS if c in CATEGORICAL_INPUTS]
NUMS = [c for c in MODEL_INPUTS if c in NUMERIC_INPUTS]
RECEIPT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("data_lines", T.LongType())])
PARTS = 64

# Key of each output table; rows repeated by a replayed micro-batch are dropped on it.
OUTPUT_KEYS = {"errors": ["batch_id", "seq"], "gate": ["batch_id"], "scored": ["batch_id", "line_no"]}


def _append(df: DataFrame, path: str, micro_batch: int) -> None:
    df.withColumn("micro_batch", F.lit(micro_batch).cast("long")).write.mode("append").parquet(path)


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One output table of the upload stream: the rows of each upload's latest decision, each key once."""
    latest = spark.read.parquet(f"{out_dir}/gate").groupBy("batch_id").agg(F.max("micro_batch").alias("micro_batch"))
    rows = spark.read.parquet(f"{out_dir}/{name}").join(latest, ["batch_id", "micro_batch"], "left_semi")
    return rows.dropDuplicates(OUTPUT_KEYS[name]).drop("micro_batch")


def _arrived(spark: SparkSession, path: str, schema: T.StructType, touched: DataFrame) -> DataFrame:
    """What has arrived so far of the touched uploads."""
    parts = [r["part"] for r in touched.select("part").distinct().collect()]
    rows = spark.read.schema(T.StructType(schema.fields + [T.StructField("part", T.IntegerType())])).parquet(path)
    return rows.where(F.col("part").isin(parts)).join(touched.select("batch_id"), "batch_id", "left_semi").drop("part")


def start_prospect_stream(
    spark: SparkSession,
    landing: str,
    receipts: str,
    batches: DataFrame,
    rules: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    ensemble: Ensemble | None = None,
    files_per_trigger: int = 4,
):
    """Start the upload stream over the files of lines in ``landing`` and of ``receipts``.

    Writes ``errors`` (the validation report of each complete upload) and ``gate`` (line and error counts, shown
    errors, accepted) under ``out_dir``, and, with an ensemble, ``scored`` (blend scores of every line of accepted
    uploads). Uploads that stay incomplete, have no receipt or are not in ``batches`` are not decided."""

    def arriving(schema: T.StructType, path: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)

    arrivals = arriving(PROSPECT_SCHEMA, landing).unionByName(arriving(RECEIPT_SCHEMA, receipts), allowMissingColumns=True)
    presets = batches.select("batch_id", "preset")
    part = F.pmod(F.xxhash64("batch_id"), F.lit(PARTS)).cast("int").alias("part")

    def publish(arrived: DataFrame, number: int) -> None:
        arrived = arrived.where("batch_id is not null").withColumn("part", part).persist()
        is_receipt = F.col("data_lines").isNotNull()
        for name, schema, rows in (("lines", PROSPECT_SCHEMA, arrived.where(~is_receipt)), ("receipts", RECEIPT_SCHEMA, arrived.where(is_receipt))):
            rows.select(*schema.fieldNames(), "part").repartition("part").write.mode("append").partitionBy("part").parquet(f"{out_dir}/{name}")
        touched = arrived.select("batch_id", "part").distinct().persist()
        told = _arrived(spark, f"{out_dir}/receipts", RECEIPT_SCHEMA, touched).groupBy("batch_id").agg(F.max("data_lines").alias("data_lines"))
        lines = clean_lines(_arrived(spark, f"{out_dir}/lines", PROSPECT_SCHEMA, touched), batches).persist()
        counts = lines.groupBy("batch_id").count()
        complete = told.join(presets, "batch_id").join(counts, "batch_id", "left").where(F.coalesce("count", F.lit(0)) >= F.col("data_lines"))
        complete = complete.select("batch_id").persist()
        due = lines.join(complete, "batch_id", "left_semi")
        report = V.validation_report(V.validate_categories(due, rules).unionByName(V.validate_ranges(due, rules))).persist()
        gate = V.batch_gate(complete, due, report).persist()
        _append(report, f"{out_dir}/errors", number)
        if ensemble is not None:
            good = due.join(gate.where("accepted").select("batch_id"), "batch_id", "left_semi")
            filled = V.fill_defaults(good, CATS, NUMS, ensemble.defaults, ensemble.call_default)
            scored = blend_decisions(ensemble.score(filled.join(presets, "batch_id")), F.col("preset"))
            columns = ["batch_id", "line_no", "recommended", "call_prob", "full_prob", "q2_prob", "combined_score"]
            _append(scored.select(*columns), f"{out_dir}/scored", number)
        shown = F.least(F.col("error_count"), F.lit(SHOWN_ERRORS)).cast("int").alias("shown_errors")
        _append(gate.select("batch_id", "line_count", "error_count", shown, "accepted"), f"{out_dir}/gate", number)
        for df in (arrived, touched, lines, complete, report, gate):
            df.unpersist()

    return arrivals.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(publish).start()
