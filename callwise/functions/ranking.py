"""Distributed running sums, global ranks and exact quantiles.

A window ordered over a whole group runs in one task. These helpers instead
range-partition the rows on (group, order) so every task holds a contiguous slice
of the order, compute running sums inside each slice, and add the totals of the
earlier slices, taken from a table with one row per (slice, group). That table has
at most ``slices + groups`` rows, so broadcasting it is safe whatever the input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Up to so many cut points are compared one by one; more are looked up in two steps.
FEW_BOUNDS = 64


def slice_bounds(df: DataFrame, slice_key: Column, slices: int, accuracy: int = 10000) -> list:
    """Up to ``slices - 1`` ascending cut points of ``slice_key`` from a one-pass quantile sketch.

    They only balance the work; results never depend on them. They are collected once
    (as many as there are slices) so every later use of the slice number is a pure function of the row.
    """
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    row = df.agg(F.percentile_approx(slice_key, probs, max(accuracy, 10 * slices)).alias("b")).first()
    values = [v for v in (row["b"] or []) if v is not None]
    return sorted(set(values))


def slice_of(slice_key: Column, bounds: list) -> Column:
    """Number of cut points at or below the key: 0 .. len(bounds)."""
    if not bounds:
        return F.lit(0)
    if len(bounds) <= FEW_BOUNDS:
        total = F.lit(0)
        for b in bounds:
            total = total + F.when(slice_key >= F.lit(b), F.lit(1)).otherwise(F.lit(0))
        return total
    size = math.isqrt(len(bounds) - 1) + 1
    parts = [bounds[i : i + size] for i in range(0, len(bounds), size)]

    def upto(sorted_values: Column) -> Column:
        return F.size(F.filter(sorted_values, lambda b: b <= slice_key))

    lists = F.array(*[F.array(*map(F.lit, part)) for part in parts])
    full = F.array(upto(F.array(*[F.lit(part[-1]) for part in parts])))
    own = F.transform(full, lambda p: p * size + F.when(p < len(parts), upto(F.get(lists, p))).otherwise(0))
    # Past the last part, which may be short, every cut point is below the key.
    return F.coalesce(F.least(F.get(own, F.lit(0)), F.lit(len(bounds))), F.lit(0))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    sum_cols: Sequence[str],
    slice_key: Column,
    slices: int | None = None,
    suffix: str = "_cum",
) -> DataFrame:
    """Add ``<c><suffix>``: the inclusive running sum of each ``c`` in ``order_cols`` order within each group.

    ``order_cols`` (sort orders) must give a total order within a group. ``slice_key``, a
    numeric expression, must not decrease along that order; rows are cut into slices by
    its quantiles, each slice is summed by a window partitioned on (group, slice), and the
    totals of earlier slices are added from a table of one row per (group, slice).
    """
    group_cols = list(group_cols)
    n = _slices(df, slices)
    key = slice_key
    bounds = slice_bounds(df, key, n)
    tagged = df.withColumn("_slice", slice_of(key, bounds))
    local_w = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = tagged.select("*", *[F.sum(c).over(local_w).alias(f"_local_{c}") for c in sum_cols])
    totals = tagged.groupBy(*group_cols, "_slice").agg(*[F.sum(c).alias(f"_total_{c}") for c in sum_cols])
    before_w = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        "_slice",
        *[F.coalesce(F.sum(f"_total_{c}").over(before_w), F.lit(0)).alias(f"_offset_{c}") for c in sum_cols],
    )
    # Null is a group of its own, so the totals are matched null-safe.
    own = offsets.select(*[F.col(c).alias(f"_own_{c}") for c in [*group_cols, "_slice"]], *[f"_offset_{c}" for c in sum_cols])
    same = [F.col(c).eqNullSafe(F.col(f"_own_{c}")) for c in [*group_cols, "_slice"]]
    joined = local.join(own, on=same, how="inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_local_{c}") + F.col(f"_offset_{c}")).alias(f"{c}{suffix}") for c in sum_cols],
    )


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    slice_key: Column,
    rank_col: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Row position (1-based, no gaps) within each group in ``order_cols`` order, without a one-task window.

    Rows tied on ``slice_key`` land in one slice, so the key should be close to unique.
    """
    with_one = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(with_one, group_cols, order_cols, ["_one"], slice_key, slices=slices)
    return ranked.withColumnRenamed("_one_cum", rank_col).drop("_one")


def value_counts_cumulative(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Per (group, distinct non-null value): count ``n_value`` and rows at or below it ``n_upto``.

    Repeated values collapse map-side first, so a value held by a third of the rows is
    one row here and cannot skew the range partitioning.
    """
    group_cols = list(group_cols)
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("n_value"))
    )
    return running_sums(
        counts, group_cols, [F.col(value_col).asc()], ["n_value"], F.col(value_col), slices=slices, suffix="_upto"
    ).withColumnRenamed(
        "n_value_upto", "n_upto"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    slices: int | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation at position q * (n - 1) of the sorted non-null values.

    Returns one row per (group, q) with columns ``q`` and ``quantile`` (groups without
    values give no rows). The order statistics at the two ranks around each position are
    found by a range condition against the cumulative counts of the distinct values;
    the probe table has ``len(probs) * 2`` rows per group.
    """
    group_cols = list(group_cols)
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
        return exact_quantiles(df, ["_all"], value_col, probs, slices=slices).drop("_all")
    cum = value_counts_cumulative(df, group_cols, value_col, slices=slices)
    sizes = cum.groupBy(*group_cols).agg(F.max("n_upto").alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    probes = (
        sizes.select(*group_cols, "_n", F.explode(qs).alias("q"))
        .withColumn("_pos", F.col("q") * (F.col("_n") - 1))
        .withColumn("_lo", F.floor("_pos").cast("bigint"))
        .withColumn("_hi", F.ceil("_pos").cast("bigint"))
        .withColumn("_frac", F.col("_pos") - F.col("_lo"))
    )
    ranks = probes.select(*group_cols, "q", F.explode(F.array(F.col("_lo"), F.col("_hi"))).alias("_rank")).distinct()
    renamed = cum.select(
        *[F.col(g).alias(f"_c_{g}") for g in group_cols],
        F.col(value_col).cast("double").alias("_v"),
        (F.col("n_upto") - F.col("n_value")).alias("_first"),
        F.col("n_upto").alias("_end"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in group_cols] + [
        F.col("_first") <= F.col("_rank"),
        F.col("_rank") < F.col("_end"),
    ]
    at_rank = F.broadcast(ranks).join(renamed, on=cond, how="inner").select(*group_cols, "q", "_rank", "_v")
    lo = at_rank.select(*group_cols, "q", F.col("_rank").alias("_lo"), F.col("_v").alias("_v_lo"))
    hi = at_rank.select(*group_cols, "q", F.col("_rank").alias("_hi"), F.col("_v").alias("_v_hi"))
    out = (
        probes.join(lo, on=[*group_cols, "q", "_lo"], how="inner")
        .join(hi, on=[*group_cols, "q", "_hi"], how="inner")
        .select(
            *group_cols,
            "q",
            F.when(F.col("_frac") == 0, F.col("_v_lo"))
            .otherwise(F.col("_v_lo") + (F.col("_v_hi") - F.col("_v_lo")) * F.col("_frac"))
            .alias("quantile"),
        )
    )
    return out
