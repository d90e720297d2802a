"""The contact log: declared schema, curation (latest version per contact) and durable writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwise.functions.columns import yes_no_label
from callwise.operators.validation import missing_to_null
from callwise.presets import MODEL_INPUTS, SOURCE_NAMES
from callwise.sources.tables import read_table, table_path

CONTACT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("contact_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("contact_ts", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("credit_default", T.StringType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("emp_var_rate", T.DoubleType()),
        T.StructField("cons_price_idx", T.DoubleType()),
        T.StructField("cons_conf_idx", T.DoubleType()),
        T.StructField("euribor3m", T.DoubleType()),
        T.StructField("nr_employed", T.DoubleType()),
        T.StructField("y", T.StringType()),
        T.StructField("agent_note", T.StringType()),
    ]
)

# Columns of a training file: the model inputs, the duration and the outcome.
TRAINING_COLUMNS = [*MODEL_INPUTS, "duration", "y"]

CONTACT_KEY = "contact_id"
VERSION_COLUMN = "loaded_at"


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared layout."""


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Fail unless ``found`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"layout differs from the declared schema; missing {missing}, unexpected {extra}")


def read_contact_log(spark: SparkSession, path: str) -> DataFrame:
    """Read raw contact records with the declared schema, rejecting files of another layout.

    Only the parquet footer is inspected for the check; the scan itself uses the
    declared schema, so no type is inferred from the data.
    """
    check_schema(spark.read.parquet(path).schema, CONTACT_LOG_SCHEMA)
    return spark.read.schema(CONTACT_LOG_SCHEMA).parquet(path)


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Contacts from semicolon-separated text with a header, typed, with a yes/no ``label``.

    Columns are found by their header names, in any order that all files of ``path`` share. Missing-value tokens
    and empty cells are null; other text, line breaks and quotes in it too, stays as it is."""
    reader = spark.read.option("header", True).option("sep", ";").option("escape", '"').option("multiLine", True)
    raw = reader.option("inferSchema", False).csv(path)
    columns = [f for f in CONTACT_LOG_SCHEMA if f.name in TRAINING_COLUMNS]
    cells = {f.name: missing_to_null(F.col(f"`{SOURCE_NAMES.get(f.name, f.name)}`")) for f in columns}
    typed = []
    for f in columns:
        cell = cells[f.name] if isinstance(f.dataType, T.StringType) else cells[f.name].cast(f.dataType)
        typed.append(cell.alias(f.name))
    return raw.select(*typed).withColumn("label", yes_no_label(F.col("y")))


def latest_versions(df: DataFrame, key: str = CONTACT_KEY, version: str = VERSION_COLUMN, within: Sequence[str] = ()) -> DataFrame:
    """Keep, per key, the row with the greatest version column.

    Rows that tie on (key, version) are exact copies, so any one of them is the row.
    ``row_number() = 1`` lets Spark insert a partial per-key limit before the shuffle,
    so repeats are dropped map-side; the shuffle is hashed on the key, which is unique
    per contact and therefore never skewed. Rows that :func:`in_buckets` dealt out stay where
    they are if ``within`` names its columns.
    """
    w = Window.partitionBy(*within, key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def curated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated contacts of a data folder: latest version per contact_id, stored values untouched."""
    return latest_versions(read_contact_log(spark, table_path(data_dir, "contact_log")))


def ingest_counts(raw: DataFrame, key: str = CONTACT_KEY, version: str = VERSION_COLUMN) -> DataFrame:
    """Rows read, exact repeats dropped and corrections applied, from the key and version columns only."""
    versions = raw.groupBy(key, version).agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.agg(
        F.sum("rows").cast("bigint").alias("rows_read"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeats_dropped"),
        (F.sum("versions") - F.count(F.lit(1))).cast("bigint").alias("corrections_applied"),
        F.count(F.lit(1)).cast("bigint").alias("contacts"),
    )


MANIFEST_SCHEMA = "version long, bucket int, path string"


def curated_files(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """(version, bucket, folder) of each bucket of the curated table's current version."""
    listed = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
    last = max(r["version"] for r in listed)
    return sorted((r["version"], r["bucket"], r["path"]) for r in listed if r["version"] == last)


def add_version(spark: SparkSession, path: str, version: int, folders: dict[int, str]) -> None:
    """Makes the bucket ``folders`` the curated table's current version.

    The list is one file, so readers see the version before or this one, and nothing in between."""
    rows = [(version, bucket, folder) for bucket, folder in sorted(folders.items())]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/manifest")


#: The columns that deal out contacts: the bucket, whose rows share a folder, and a piece of it, whose rows share a task.
DEALT = ["bucket", "piece"]
PIECES = 4


def in_buckets(rows: DataFrame, buckets: int) -> DataFrame:
    """Rows dealt to tasks by the columns DEALT, so that all versions of a contact and its folder's other rows meet."""
    bucket = F.pmod(F.xxhash64(CONTACT_KEY), F.lit(buckets)).cast("int").alias("bucket")
    piece = F.pmod(F.xxhash64(CONTACT_KEY, F.lit("piece")), F.lit(PIECES)).cast("int").alias("piece")
    return rows.select("*", bucket, piece).repartition(*DEALT)


def write_buckets(rows: DataFrame, path: str, buckets: int) -> dict[int, str]:
    """Write rows as parquet into a new folder, one folder for each hash bucket of contact_id that holds any.

    Rows that :func:`in_buckets` dealt out are written without being moved again."""
    dealt = rows if set(DEALT) <= set(rows.columns) else in_buckets(rows, buckets)
    dealt = dealt.drop("piece")
    dealt.write.mode("errorifexists").partitionBy("bucket").parquet(path)
    fields = [f for f in dealt.schema.fields if f.name != "bucket"]
    written = rows.sparkSession.read.schema(T.StructType([*fields, T.StructField("bucket", T.IntegerType())])).parquet(path)
    return {r["bucket"]: f"{path}/bucket={r['bucket']}" for r in written.select("bucket").distinct().collect()}


def write_curated(curated: DataFrame, path: str, buckets: int = 64) -> None:
    """Write curated contacts as the first version of a table of immutable files.

    They are spread over ``buckets`` folders by contact_id, so that a merge rewrites only those it touches. An
    empty table keeps one empty folder."""
    folders = write_buckets(curated, f"{path}/first", buckets)
    add_version(curated.sparkSession, path, 1, folders or {0: f"{path}/first"})


def read_curated(spark: SparkSession, path: str, schema: T.StructType = CONTACT_LOG_SCHEMA, buckets: list[int] | None = None) -> DataFrame:
    """The curated table's current version, or the given ``buckets`` of it."""
    folders = [folder for _, bucket, folder in curated_files(spark, path) if buckets is None or bucket in buckets]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
