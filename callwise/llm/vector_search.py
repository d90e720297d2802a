"""Nearest vectors by inner product, by counting collisions in sorted projections.

Scaled into the unit ball and lifted onto the sphere by one more component, the vectors with the largest
inner product are the nearest ones. Each vector is projected on a number of axes, and each axis keeps its
projections in one sorted array. A query opens a window around its own projection on every axis. A vector at
distance ``r`` collides, that is lies in a window of half-width ``WINDOW * r``, on a known share of the axes,
so those that collide often enough are compared exactly. As long as too few of them are near enough, the
windows grow with the radius: the arrays serve every radius, and only the newly covered ends are counted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.llm.tables import stored
from callwise.sources.tables import read_table

AXES = 48
WINDOW = 1.0
#: A vector may collide on so many standard deviations fewer axes than one at the radius does on average.
SLACK = 1.2
FIRST_RADIUS, GROWTH = 0.5, 2.0
#: Products in single precision are off by less than this share of the largest possible one.
ROUGHNESS = 1e-5
BLOCK_NUMBERS = 1 << 21


def sorted_projections(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random axes, orthogonal as far as possible, and for each the order of the points and their sorted places."""
    size, rng = points.shape[1], np.random.default_rng(12)
    axes = np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-AXES // size))], axis=1)[:, :AXES]
    places = np.ascontiguousarray((points @ axes).T)
    order = np.argsort(places, axis=1)
    return axes, order, np.take_along_axis(places, order, axis=1)


def exact_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed in order of the components, so that equal vectors get equal ones."""
    out = np.zeros(len(vectors))
    for i in range(len(query)):
        out += vectors[:, i] * query[i]
    return out


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, longest: float, k: int):
    """For each query the rows that may be among its ``k`` nearest of ``vectors``, as (query, row, product) arrays."""
    inside = vectors / longest
    lift = np.sqrt(np.maximum(0, 1 - (inside * inside).sum(axis=1)))
    axes, order, places = sorted_projections(np.column_stack([inside, lift]))
    lengths = np.sqrt((queries * queries).sum(axis=1))
    centres = np.column_stack([queries / lengths[:, None], np.zeros(len(queries))]) @ axes
    width = WINDOW / math.sqrt(len(axes))
    share = math.erf(WINDOW / math.sqrt(2))
    enough = share * AXES - SLACK * math.sqrt(share * (1 - share) * AXES)
    rough = vectors.astype(np.float32)
    out = []
    for number, (query, centre) in enumerate(zip(queries, centres)):
        waiting = ids != query_ids[number]
        wanted = min(k, int(waiting.sum()))
        if not wanted:
            continue
        low = high = [row.searchsorted(c) for row, c in zip(places, centre)]
        collisions = np.zeros(len(ids), dtype=np.uint8)
        near, products, radius = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32), FIRST_RADIUS
        while True:
            wider_low = [row.searchsorted(c) for row, c in zip(places, centre - width * radius)]
            wider_high = [row.searchsorted(c) for row, c in zip(places, centre + width * radius)]
            for row, a, b, c, d in zip(order, wider_low, low, high, wider_high):
                collisions[row[a:b]] += 1
                collisions[row[c:d]] += 1
            low, high = wider_low, wider_high
            more = np.flatnonzero(waiting & ((collisions >= enough) | (radius >= 2)))
            waiting[more] = False
            near, products = np.append(near, more), np.append(products, rough[more] @ query.astype(np.float32))
            if len(near) < wanted:
                radius = min(radius * GROWTH, 2.0)
                continue
            last = float(np.partition(products, -wanted)[-wanted])
            reach = math.sqrt(max(0.0, 2 - 2 * last / (longest * lengths[number])))
            if reach <= radius or radius >= 2:
                break
            radius = reach
        best = near[products >= last - ROUGHNESS * longest * lengths[number]]
        exact = exact_products(vectors[best], query)
        first = np.lexsort((ids[best], -exact))[:wanted]
        out.append((np.full(len(first), query_ids[number]), ids[best[first]], exact[first]))
    return [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)]


def nearest(vectors: DataFrame, is_query: str, id_col: str, vector: str, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each row that meets
    the condition ``is_query``, itself left out; equal products go to the smaller id.

    A row is found with a probability of about 0.95 or more. Vectors that are null, empty, zero or hold a null
    or non-finite component take no part, nor do rows without an id. Rows that share an id count once, by the
    smallest of their vectors. Only vectors of one length are compared. Every block of rows meets every block
    of queries, each small enough for one task."""
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.where(usable).withColumn("length", length).where("length > 0")
    rows = stored(rows.groupBy("id").agg(F.min("v").alias("v"), F.max("length").alias("length"), F.max("asks").alias("asks")), "vectors")
    numbers = F.size("v").cast("long")
    total, asked, longest = rows.agg(F.sum(numbers), F.sum(F.when(F.col("asks"), numbers)), F.max("length")).first()
    at_once = min(BLOCK_NUMBERS, (total or 0) // vectors.sparkSession.sparkContext.defaultParallelism + (1 << 18))
    blocks, chunks = (total or 0) // at_once + 1, (asked or 0) // BLOCK_NUMBERS + 1

    def dealt(own: int, others: int, names: list[str]) -> list:
        part = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        return [F.size("v").alias("size"), part.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(names[1])]

    keys = ["size", "block", "chunk"]
    index = rows.select("id", "v", *dealt(blocks, chunks, ["block", "chunk"]))
    queries = rows.where("asks").select("id", "v", *dealt(chunks, blocks, ["chunk", "block"]))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.int64)] * 2 + [np.zeros(0)]
        if len(left) and len(right):
            (a, x), (b, q) = (
                (np.asarray(t["id"]), np.asarray(t["v"].combine_chunks().flatten()).reshape(len(t), -1)) for t in (left, right)
            )
            found = search(a, x, b, q, longest, k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    found = index.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")
    by = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", "vec_id", "embedding", 20)
