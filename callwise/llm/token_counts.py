"""Token counts of a changing corpus, kept as totals that only ever take signed additions.

A ledger folder holds one set of signed totals for each committed batch: new documents add
their tokens, deleted ones take them away, revised ones do both. Totals by source, language
and tokenizer version are the sum over batches, so no batch needs the corpus again.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.tables import stored
from callwise.session import scratch_path
from callwise.sources.tables import read_table

#: How byte-level BPE vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ("source", "lang", "tokenizer")
LEDGER = "batch_id string, attempt string, parts long, source string, lang string, tokenizer string, documents long, tokens long"


def token_count(text: Column, ranks_file: str) -> Column:
    """Tokens of each whole text under a byte-level BPE vocabulary of ranks; null has none.

    The file is read here and sent along, so executors need no copy of it."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        encoding = tiktoken.Encoding("ledger", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for texts in batches:
            yield pa.array(np.fromiter((len(encoding.encode_ordinary(t)) if t else 0 for t in texts.to_pylist()), np.int64, len(texts)))

    return F.arrow_udf(run, "long")(text)


def counted(docs: DataFrame, ranks_file: str, version: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of each row."""
    return docs.select(F.col(doc_id).alias("doc_id"), "source", "lang", F.lit(version).alias("tokenizer"), token_count(F.col(text), ranks_file).alias("tokens"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed rows that lead from one table of counts to the next: a revised document leaves and enters again.

    Rows that are equal in both cancel out, repeated ones one by one."""
    columns = ["doc_id", *GROUP, "tokens"]
    signed = before.select(*columns, F.lit(-1).alias("sign")).unionByName(after.select(*columns, F.lit(1).alias("sign")))
    return signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0")


def commit(ledger: str, batch_id: str, signed: DataFrame) -> None:
    """Adds a batch of signed rows (source, lang, tokenizer, tokens, sign) to the ledger, once.

    Each row also says how many rows its attempt has. Readers take the first whole attempt of a batch, so a
    commit that was cut short or is repeated changes nothing."""
    totals = signed.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    totals = stored(totals, "batch-totals")
    parts = totals.count()
    labelled = totals.select(F.lit(batch_id).alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt"), F.lit(parts).cast("long").alias("parts"), "*")
    labelled.write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches.

    Null sources and languages are groups of their own; groups that are back at no documents are left out."""
    rows = spark.read.schema(LEDGER).parquet(ledger)
    whole = rows.groupBy("batch_id", "attempt").agg(F.count(F.lit(1)).alias("n"), F.max("parts").alias("parts")).where("n = parts")
    first = whole.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    summed = rows.join(first, ["batch_id", "attempt"]).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return summed.where("documents <> 0 or tokens <> 0")


def token_totals(spark: SparkSession, data_dir: str, ranks_file: str, version: str = "byte_bpe_50k") -> DataFrame:
    """Token totals of all documents, kept in a new ledger to which they are committed as the first batch."""
    ledger = scratch_path(spark, "token-ledger")
    rows = counted(read_table(spark, data_dir, "documents"), ranks_file, version)
    commit(ledger, "documents", rows.withColumn("sign", F.lit(1)))
    return totals(spark, ledger)
