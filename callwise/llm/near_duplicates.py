"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

Every shingle of a document starts a Poisson process whose rate is its weight; each arrival
falls into a random register, and a register keeps the shingle that arrived first. Two
documents agree in a register with the probability Jaccard similarity of their weighted
shingles. Registers are banded into buckets, and documents that share a bucket are verified
on their whole shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.arrays import ASCII_LOWER, ODD, WORD_BYTES, flat, mix, prefix_hash, shingles, slices, span_hashes, words
from callwise.llm.tables import components, stored
from callwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
ARRIVALS = 16
#: Ratio between neighbouring ranges of set sizes, and slack for rounding errors in their bounds.
SIZE_STEP, ROUNDING = 1.05, 1e-9


def text_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of some texts, and the row each is from."""
    body, offsets = flat(texts)
    starts, ends, owner = words(body, offsets, WORD_BYTES)
    total, back = prefix_hash(ASCII_LOWER[body])
    return shingles(span_hashes(total, back, starts, ends), owner, size)


def weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row with weight 1 + ln(count), so that repeated lines don't drown the rest."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]) if len(hashes) else order
    return hashes[first], owner[first], 1 + np.log(np.diff(np.r_[first, len(hashes)]))


def signatures(hashes: np.ndarray, owner: np.ndarray, weight: np.ndarray, rows: int, registers: int) -> np.ndarray:
    """A (rows, registers) table with the shingle that arrived first in each register.

    A shingle stops producing arrivals once they come later than every register's first."""
    time = np.full(rows * registers, np.inf)
    at = np.zeros(len(hashes))
    live, step, seen = np.arange(len(hashes)), 0, []
    while len(live):
        count = 1 if step == 0 else ARRIVALS
        draw = mix(mix(hashes[live])[:, None] + ODD * np.arange(step + 1, step + count + 1, dtype=np.uint64)[None, :])
        wait = -np.log((draw >> np.uint64(24)).astype(np.float64) * 2.0**-40 + 2.0**-41) / weight[live][:, None]
        when = at[live][:, None] + np.cumsum(wait, axis=1)
        slot = owner[live][:, None] * registers + ((draw & np.uint64(0xFFFFFF)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(time, slot.ravel(), when.ravel())
        early = when <= time[slot]
        seen.append((slot[early], when[early], np.broadcast_to(hashes[live][:, None], when.shape)[early]))
        at[live] = when[:, -1]
        latest = time.reshape(rows, registers).max(axis=1)
        live = live[at[live] < latest[owner[live]]]
        step += count
    out = np.zeros(rows * registers, dtype=np.uint64)
    for slot, when, own in seen:
        won = when == time[slot]
        out[slot[won]] = own[won]
    return out.reshape(rows, registers)


def lists(values: np.ndarray, owner: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """One list per row from values sorted by row."""
    ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=rows))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def signature(text: Column) -> Column:
    """struct<one, two, bands>: a 128-bit hash of the word sequence, and the bucket of each band.

    All are null for a text that is null or has no words."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for a, b in slices(batch):
                hashes, owner = text_shingles(batch[a:b], SHINGLE_WORDS)
                n = b - a
                none = np.bincount(owner, minlength=n) == 0
                place = np.arange(len(hashes), dtype=np.uint64)
                first = np.r_[0, np.cumsum(np.bincount(owner, minlength=n))][:-1].astype(np.uint64)
                one, two = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                for whole, salt in ((one, ODD), (two, np.uint64(0xD1B54A32D192ED03))):
                    np.add.at(whole, owner, mix(hashes + salt * (place - first[owner] + np.uint64(1))))
                own = signatures(*weighted(hashes, owner), n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                key = np.zeros((n, BANDS), dtype=np.uint64)
                for i in range(ROWS):
                    key = mix(key * ODD + own[:, :, i])
                bands = lists(key.view(np.int64).ravel(), np.repeat(np.arange(n), BANDS), n, pa.int64())
                out.append(pa.StructArray.from_arrays([pa.array(one.view(np.int64), mask=none), pa.array(two.view(np.int64), mask=none), bands], ["one", "two", "bands"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("one", pa.int64()), ("two", pa.int64()), ("bands", pa.list_(pa.int64()))]))

    return F.arrow_udf(run, "one long, two long, bands array<long>")(text)


def shingle_set(text: Column) -> Column:
    """The distinct shingles of a text as 32-bit hashes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [pa.array([], pa.list_(pa.int32()))]
            for a, b in slices(batch):
                hashes, owner = text_shingles(batch[a:b], SHINGLE_WORDS)
                both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
                out.append(lists((both & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), (both >> np.uint64(32)).astype(np.int64), b - a, pa.int32()))
            yield pa.concat_arrays(out)

    return F.arrow_udf(run, "array<int>")(text)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of SIMILARITY or more."""
    left = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("own")), "b")
    both = left.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("other")), "a")
    shared = F.size(F.array_intersect("own", "other"))
    return both.where(shared >= SIMILARITY * (F.size("own") + F.size("other") - shared)).select("a", "b")


def rare_shingle_pairs(left: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents in different components that can be similar enough, none left out.

    Two sets of sizes m and n with a Jaccard similarity s share at least t = s / (1 + s) * (m + n) shingles, so
    the rarest shingle they share is among the m - t + 1 rarest of the one and the n - t + 1 rarest of the
    other. As t depends on both sizes, each document is entered once for every range of sizes its partner can
    have. Passages that very many documents have are not among the rarest, so they bring no pairs."""
    each = left.join(sets, "id").select("id", "component", F.explode("shingles").alias("g"))
    often = each.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    ranked = each.join(often, "g").groupBy("id", "component").agg(F.array_sort(F.collect_list(F.struct("n", "g", "lo", "hi"))).alias("r"))

    def size_range(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_STEP)).cast("int")

    size, part = F.col("size"), SIMILARITY / (1 + SIMILARITY)
    ranked = ranked.select("id", "component", F.size("r").alias("size"), F.posexplode("r").alias("place", "s"))
    shared = ranked.where("s.lo < s.hi").select("id", "component", "size", "place", "s.g", size_range(size).alias("own"))
    partners = F.sequence(size_range(size * SIMILARITY * (1 - ROUNDING)), size_range(size / SIMILARITY * (1 + ROUNDING)))
    least = F.pow(F.lit(SIZE_STEP), F.col("other")) * (1 - ROUNDING)
    rare = shared.withColumn("other", F.explode(partners)).where(size - F.col("place") >= part * (size + least) * (1 - ROUNDING))
    rare = rare.withColumn("small", F.least("own", "other")).withColumn("large", F.greatest("own", "other"))
    key = ["g", "small", "large"]
    apart = rare.groupBy(*key).agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select(*key)
    rare = rare.join(apart, key)
    other = rare.select(*key, *(F.col(c).alias(f"p_{c}") for c in ("id", "component", "size", "place", "own")))
    rest = F.least(size - F.col("place"), F.col("p_size") - F.col("p_place"))
    met = rare.join(other, key).where(
        (F.col("component") < F.col("p_component")) & (F.col("other") == F.col("p_own")) & (rest >= part * (size + F.col("p_size")) * (1 - ROUNDING))
    )
    return met.select(F.least("id", "p_id").alias("a"), F.greatest("id", "p_id").alias("b")).distinct()


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, class_id, n_links) for every id: the smallest id that near-duplicate links reach from it.

    Texts with equal word sequences are one class at once and only their smallest id goes on. In every
    bucket, documents are first compared with the one that meets the most others over all bands, which is near
    the middle of its group; so a large group costs few comparisons more than it has members. Documents of a bucket that are then still in different classes are compared with all
    others with which they share a rare shingle. ``n_links`` counts the verified links of a class
    representative. A text without words is a class of its own. Rows that share an id are one document;
    null ids are left out."""
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(ids.select("id", signature(F.col("text")).alias("s")).select("id", "s.*"), "signatures")
    least = signed.where("one is not null").groupBy("one", "two").agg(F.min("id").alias("rep"))
    copies = signed.join(least, ["one", "two"]).select("id", "rep")
    entries = (
        signed.join(least.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
        .where("one is not null")
        .select("id", F.posexplode("bands").alias("band", "key"))
    )
    full = entries.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = stored(entries.join(full, ["band", "key"]), "buckets")
    met = entries.groupBy("id").agg(F.sum("n").alias("met"))
    pivot = entries.join(met, "id").groupBy("band", "key").agg(F.max(F.struct("met", "id")).alias("p"))
    nodes = stored(entries.select("id").distinct(), "candidates")
    sets = stored(ids.join(nodes, "id", "left_semi").select("id", shingle_set(F.col("text")).alias("shingles")).dropDuplicates(["id"]), "shingles")

    pairs = entries.join(pivot.select("band", "key", F.col("p.id").alias("p")), ["band", "key"])
    pairs = pairs.where("id <> p").select(F.least("id", "p").alias("a"), F.greatest("id", "p").alias("b")).distinct()
    links = stored(verified(pairs, sets), "links")
    classed = entries.join(stored(components(links), "components"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = classed.groupBy("band", "key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    left = stored(classed.join(mixed, ["band", "key"]).select("id", "component").distinct(), "undecided")
    links = links.unionByName(stored(verified(rare_shingle_pairs(left, sets), sets), "links"))
    joined = stored(components(links), "components")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_links"))
    return (
        ids.select("id").distinct()
        .join(copies.groupBy("id").agg(F.min("rep").alias("rep")), "id", "left")
        .join(joined.select(F.col("id").alias("rep"), "component"), "rep", "left")
        .join(degree, "id", "left")
        .select("id", F.coalesce("component", "rep", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies; ``kept`` marks one document of each."""
    found = duplicate_classes(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", (F.col("id") == F.col("class_id")).alias("kept"), "n_links")
