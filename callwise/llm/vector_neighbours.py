"""Near-duplicate embeddings by hashing to the E8 lattice.

Random projections take a unit vector to eight dimensions, where the nearest point of the E8
lattice is its cell. E8 is two interleaved copies of the lattice D8, so each table has two
cells to probe: the nearest point in either copy. Vectors that share a cell in any table are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import ODD, mix
from callwise.llm.tables import components, stored
from callwise.sources.tables import read_table

#: Narrow cells keep unrelated vectors apart (about one pair in 700 shares one); with so many tables, 97% of
#: the pairs with a cosine of 0.93, and nearly all closer ones, still share a cell in one of them.
TABLES = 24
SCALE = 6.0
SIMILARITY = 0.93


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates have an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def cells(vector: Column, tables: int = TABLES, scale: float = SCALE) -> Column:
    """The cells of a vector of unit length: two for each table."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = np.zeros((len(batch), 2 * tables), dtype=np.uint64)
            sizes = np.asarray(batch.value_lengths())
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = np.asarray(batch.take(pa.array(own)).flatten()).reshape(len(own), size)
                rng = np.random.default_rng(8)
                for t in range(tables):
                    axes = np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
                    y = x @ axes * scale * np.sqrt(max(size, 8) / 32) + rng.uniform(0, 1, 8)
                    for half in (0, 1):
                        point = np.rint(2 * nearest_d8(y - half / 2)).astype(np.int64).view(np.uint64)
                        key = np.full(len(own), 2 * t + half + 1, dtype=np.uint64)
                        for i in range(8):
                            key = mix(key * ODD + point[:, i])
                        keys[own, 2 * t + half] = key
            ends = np.arange(len(batch) + 1, dtype=np.int32) * 2 * tables
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel()))

    return F.arrow_udf(run, "array<long>")(vector)


def cosine(a: Column, b: Column) -> Column:
    """Products of vectors of unit length in double precision; of different lengths, 0."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = np.asarray(left.value_lengths())
        alike = sizes == np.asarray(right.value_lengths())
        out = np.zeros(len(sizes))
        if alike.any():
            x, y = (np.asarray(side.filter(pa.array(alike)).flatten()) for side in (left, right))
            out[alike] = np.add.reduceat(x * y, np.cumsum(sizes[alike]) - sizes[alike])
        return pa.array(out)

    return F.arrow_udf(run, "double")(a, b)


def similar_vectors(vectors: DataFrame, id_col: str, vector: str, label: str) -> DataFrame:
    """(id, n_links, component) for every vector: how many others with its label have a cosine of SIMILARITY
    or more, and the smallest id that such links reach.

    Equal vectors are compared once for all. Vectors that are null, zero or hold a null or non-finite
    component, and those without a label, have no links. Null ids are left out and rows that share an id
    are one vector each, with the links of all of them."""
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label")
    )
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = rows.where(usable & F.col("label").isNotNull()).withColumn("norm", norm).where("norm > 0")
    unit = unit.select("id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("v")).withColumn("h", F.xxhash64("v"))
    groups = stored(unit.groupBy("label", "h", "v").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("n")), "vectors")
    members = unit.join(groups.select("label", "h", "v", "rep", "n"), ["label", "h", "v"]).select("id", "rep", "n")
    entries = groups.select("rep", "label", F.explode(cells(F.col("v"))).alias("cell")).distinct()
    other = entries.select(F.col("rep").alias("b"), "label", "cell")
    pairs = entries.withColumnRenamed("rep", "a").join(other, ["label", "cell"]).where("a < b").select("a", "b").distinct()
    both = pairs.join(groups.select(F.col("rep").alias("a"), F.col("v").alias("x"), F.col("n").alias("n_a")), "a")
    both = both.join(groups.select(F.col("rep").alias("b"), F.col("v").alias("y"), F.col("n").alias("n_b")), "b")
    links = stored(both.select("a", "b", "n_a", "n_b", cosine(F.col("x"), F.col("y")).alias("c")).where(F.col("c") >= SIMILARITY), "vector-links")
    degree = links.select(F.inline(F.array(F.struct(F.col("a").alias("rep"), F.col("n_b").alias("k")), F.struct(F.col("b").alias("rep"), F.col("n_a").alias("k")))))
    degree = degree.groupBy("rep").agg(F.sum("k").alias("k"))
    joined = stored(components(links.select("a", "b")), "vector-components").withColumnRenamed("id", "rep")
    found = members.join(degree, "rep", "left").join(joined, "rep", "left")
    found = found.groupBy("id").agg(F.max(F.coalesce("k", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.min(F.coalesce("component", "rep")).alias("component"))
    return rows.select("id").join(found, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; ``kept`` marks one vector of each group."""
    found = similar_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
