"""Seeded, exact-size splits, folds and column shuffles.

Membership depends only on the key and the seed: each row gets a seeded 64-bit hash
of its key, and rows are ranked by (hash, key) with the distributed ranking helper,
so the result does not change with partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.functions.ranking import global_rank
from callwise.functions.scalars import attach_row


#: Leading bits of a hash by which rows are counted: a range holds one row of 65,536.
HASH_BITS = 16


def seeded_hash(key: str, seed: int, salt: str = "", extra: list[str] | None = None) -> F.Column:
    return F.xxhash64(F.col(key), F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in (extra or [])])


def random_split(df: DataFrame, key: str = "contact_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows are 'test', the rest 'train'."""
    ranked = global_rank(
        df.withColumn("_h", seeded_hash(key, seed, "split")), [], [F.col("_h"), F.col(key)], F.col("_h"), rank_col="_rank"
    )
    size = df.agg(F.count(F.lit(1)).alias("_n"))
    with_n = attach_row(ranked, size)
    quota = F.ceil(F.lit(float(test_size)) * F.col("_n") - F.lit(1e-9))
    return with_n.withColumn(
        "split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_rank", "_n")


def largest_remainder_quotas(class_counts: dict, test_size: float) -> dict:
    """Share ceil(test_size * n) test rows among classes: floor of each exact share, then one
    more to the classes with the largest remainders (ties to the smaller class value)."""
    n = sum(class_counts.values())
    total = math.ceil(test_size * n - 1e-9)
    exact = {c: test_size * n * k / n for c, k in class_counts.items()} if n else {}
    quotas = {c: math.floor(v + 1e-9) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[: max(0, left)]:
        quotas[c] += 1
    return quotas


def last_hashes(hashes: DataFrame, label: str, quotas: dict) -> dict | None:
    """For each class with a quota, the hash ``_h`` up to which lie exactly so many of its rows; None if equal hashes prevent it.

    Rows are counted in ranges of hashes, and only the different hashes of the range in which the quota is reached come to
    the driver."""
    part = F.shiftright("_h", 64 - HASH_BITS)
    counts = hashes.where(~F.isnull(label)).groupBy(label, part.alias("_part")).count().orderBy(label, "_part").collect()
    places, below = {}, dict.fromkeys(quotas, 0)
    for value, number, n in counts:
        if below[value] < quotas[value] <= below[value] + n:
            places[value] = (number, quotas[value] - below[value])
        below[value] += n
    if set(places) != {value for value, quota in quotas.items() if quota}:
        return None
    wanted = F.lit(False)
    for value, (number, _) in places.items():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (part == number))
    found = hashes.where(wanted).groupBy(label, "_h").count().orderBy(label, "_h").collect()
    last, below = {}, dict.fromkeys(places, 0)
    for value, h, n in found:
        below[value] += n
        if below[value] == places[value][1]:
            last[value] = h
    return last if len(last) == len(places) else None


def stratified_split(
    df: DataFrame, label: str = "label", key: str = "contact_id", test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` keeping class proportions: each class's test share is its largest-remainder quota.

    Only the hash of the last test row of each class is looked up, so no row is sorted or moved. Where keys repeat
    right there, the rows are ranked instead.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}
    quotas = largest_remainder_quotas(counts, test_size)
    last = last_hashes(df.select(label, seeded_hash(key, seed, "stratified").alias("_h")), label, quotas)
    if last is not None:
        chosen = F.lit(False)
        for value, h in last.items():
            chosen = chosen | (F.col(label).eqNullSafe(F.lit(value)) & (seeded_hash(key, seed, "stratified") <= F.lit(h)))
        return df.select(label, *[c for c in df.columns if c != label], F.when(chosen, F.lit("test")).otherwise(F.lit("train")).alias("split"))
    spark = df.sparkSession
    quota_df = spark.createDataFrame(
        [(c, q) for c, q in quotas.items()], f"{label} {df.schema[label].dataType.simpleString()}, _quota long"
    )
    ranked = global_rank(
        df.withColumn("_h", seeded_hash(key, seed, "stratified")), [label], [F.col("_h"), F.col(key)], F.col("_h"), rank_col="_rank"
    )
    return (
        ranked.join(F.broadcast(quota_df), on=label, how="left")
        .withColumn("split", F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")))
        .drop("_h", "_rank", "_quota")
    )


def stratified_folds(df: DataFrame, label: str = "label", key: str = "contact_id", k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each class, fold sizes differ by at most one."""
    ranked = global_rank(
        df.withColumn("_h", seeded_hash(key, seed, "folds")), [label], [F.col("_h"), F.col(key)], F.col("_h"), rank_col="_rank"
    )
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank")


def permute_columns(
    df: DataFrame,
    key: str,
    value: F.Column,
    seed: int,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``permuted``: within each group, ``value`` moved between rows by a seeded permutation.

    Rows are ranked under two independent seeded hashes; the row at rank r under the
    first receives the value of the row at rank r under the second. The multiset of
    values is kept exactly, nulls included.
    """
    group_cols = list(group_cols or [])
    base = df.withColumn("_value", value)
    receivers = global_rank(
        base.withColumn("_h", seeded_hash(key, seed, "receive", group_cols)), group_cols, [F.col("_h"), F.col(key)], F.col("_h"), rank_col="_rank"
    ).drop("_h")
    donors = global_rank(
        base.select(*group_cols, key, "_value").withColumn("_h", seeded_hash(key, seed, "donate", group_cols)),
        group_cols,
        [F.col("_h"), F.col(key)],
        F.col("_h"),
        rank_col="_rank",
    ).select(*group_cols, "_rank", F.col("_value").alias("permuted"))
    return receivers.join(donors, on=[*group_cols, "_rank"], how="inner").drop("_rank", "_value")
