"""Intermediate tables in the cluster's shared folder, and connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.session import scratch_path, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and reads it back: it is computed once, its size is known to the
    optimizer, and a lost executor loses none of it."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BLOCK_BYTES = 24 << 20


def in_blocks(docs: DataFrame, doc_id: str, text: str, *more: Column, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(id, text, ..., block) with a block number that deals out the texts evenly, and the number of blocks.

    A block holds about ``block_bytes`` of text, so that one task can hold it; null texts are empty."""
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *more)
    size = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = size // block_bytes + 1
    return texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int")), blocks


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links reach from it.

    Alternates large-star and small-star steps: each replaces a node's links by links to the smallest
    neighbour, so the table never grows and long chains halve. Every step is an aggregate and a join, and
    only two numbers per step reach the driver."""
    shared_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
