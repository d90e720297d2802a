"""Profiling operators: overview, class balance, summaries, segments, crosstabs, bins, correlations.

Columns to profile are stacked into long (column, value) form so one scan with a partial
aggregate serves all of them; everything after that runs on tables the size of the
vocabulary or the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callwise.functions.columns import ratio, ratio_or_zero, round_half_even
from callwise.functions.ranking import exact_quantiles
from callwise.functions.scalars import attach_row
from callwise.operators.features import category_levels, stack_columns


def stack_numeric(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form with ``column_name`` and ``value`` as double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def table_overview(df: DataFrame, columns: Sequence[str], label: str = "label") -> DataFrame:
    """Row count, column count and names of the source layout, overall positive rate."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.lit(len(columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in columns]).alias("column_names"),
        ratio(F.sum(label), F.count(F.lit(1))).alias("positive_rate"),
    )


def class_distribution(df: DataFrame, outcome: str = "y", by: str = "contact") -> DataFrame:
    """Count and percent of each outcome value, for all rows ('all') and per value of ``by``."""
    counts = df.groupBy(F.col(by).alias("scope"), F.col(outcome).alias("y")).agg(F.count(F.lit(1)).alias("row_count"))
    overall = counts.groupBy("y").agg(F.sum("row_count").alias("row_count")).withColumn("scope", F.lit("all"))
    both = counts.where(F.col("scope").isNotNull()).unionByName(overall)
    w = Window.partitionBy("scope")
    return both.select(
        "scope", "y", F.col("row_count").cast("bigint"), (F.lit(100.0) * F.col("row_count") / F.sum("row_count").over(w)).alias("pct")
    )


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, mean, sample std, min, interpolated quartiles, max (nulls ignored)."""
    long = stack_numeric(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(name) for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(moments, "column_name", "left")
        .join(wide, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )


def conversion_rate_by(df: DataFrame, features: Sequence[str], label: str = "label", min_count: int = 0) -> DataFrame:
    """Per feature and non-null value (as text, exactly as stored): rows, positives, conversion_rate."""
    long = stack_columns(df, features, keep=[label]).where(F.col("value").isNotNull())
    agg = long.groupBy(F.col("column_name").alias("feature"), "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(label).cast("bigint").alias("positives"),
    )
    if min_count:
        agg = agg.where(F.col("rows") >= min_count)
    return agg.withColumn("conversion_rate", ratio(F.col("positives"), F.col("rows")))


def left_closed_bin(col: F.Column, edges: Sequence[float]) -> F.Column:
    """Index of the [edge_i, edge_i+1) bin holding the value; null outside [first, last)."""
    expr = F.lit(None).cast("int")
    for i in range(len(edges) - 2, -1, -1):
        expr = F.when((col >= F.lit(edges[i])) & (col < F.lit(edges[i + 1])), F.lit(i)).otherwise(expr)
    return expr


def binned_label(col: F.Column, edges: Sequence[float], labels: Sequence[str]) -> F.Column:
    """Label of the left-closed bin holding the value; null outside [first, last)."""
    expr = F.lit(None).cast("string")
    for i in range(len(edges) - 2, -1, -1):
        expr = F.when((col >= F.lit(edges[i])) & (col < F.lit(edges[i + 1])), F.lit(labels[i])).otherwise(expr)
    return expr


def right_closed_bin(col: F.Column, edges: Sequence[float], open_top: bool = True) -> F.Column:
    """Index of the (edge_i, edge_i+1] bin; with ``open_top`` everything above the last edge is one more bin."""
    n = len(edges) - 1
    expr = F.when(col > F.lit(edges[-1]), F.lit(n)) if open_top else F.lit(None).cast("int")
    for i in range(n - 1, -1, -1):
        expr = F.when((col > F.lit(edges[i])) & (col <= F.lit(edges[i + 1])), F.lit(i)).otherwise(expr)
    return expr


def segment_profile(
    df: DataFrame,
    segments: dict[str, F.Column],
    ordered_levels: dict[str, Sequence[str]] | None = None,
    label: str = "label",
) -> DataFrame:
    """Per segment and value: row_count, % of all rows, yes count and yes rate %, both rounded half to even.

    ``segments`` maps a segment name to a string expression (null = no value). Levels listed
    in ``ordered_levels`` always appear, with zeros when empty.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("segment"), expr.cast("string").alias("value")) for name, expr in segments.items()])
    long = df.select(label, F.inline(pairs))
    agg = long.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("row_count"), F.sum(label).alias("yes_count"))
    total = df.agg(F.count(F.lit(1)).alias("_N"))
    present = agg.where(F.col("value").isNotNull())
    if ordered_levels:
        spark = df.sparkSession
        levels = spark.createDataFrame(
            [(s, v) for s, vs in ordered_levels.items() for v in vs], "segment string, value string"
        )
        present = present.join(levels, ["segment", "value"], "full")
    return attach_row(present, total).select(
        "segment",
        "value",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        round_half_even(F.lit(100.0) * F.coalesce(F.col("row_count"), F.lit(0)) / F.col("_N"), 2).alias("pct_of_all"),
        F.coalesce(F.col("yes_count"), F.lit(0)).cast("bigint").alias("yes_count"),
        round_half_even(ratio_or_zero(F.lit(100.0) * F.col("yes_count"), F.col("row_count")), 2).alias("yes_rate_pct"),
    )


def crosstab_with_margins(df: DataFrame, features: Sequence[str], outcome: str = "y") -> DataFrame:
    """Per feature and value: counts of y = 'no' and 'yes' and their sum, plus an 'All' row per feature."""
    long = stack_columns(df, features, keep=[outcome]).where(F.col("value").isNotNull())
    per = long.groupBy(F.col("column_name").alias("feature"), "value").agg(
        F.count_if(F.col(outcome) == "no").alias("no_count"), F.count_if(F.col(outcome) == "yes").alias("yes_count")
    )
    margins = per.groupBy("feature").agg(F.sum("no_count").alias("no_count"), F.sum("yes_count").alias("yes_count")).withColumn(
        "value", F.lit("All")
    )
    both = per.unionByName(margins)
    return both.select(
        "feature",
        "value",
        F.col("no_count").cast("bigint"),
        F.col("yes_count").cast("bigint"),
        (F.col("no_count") + F.col("yes_count")).cast("bigint").alias("all_count"),
    )


def binned_conversion(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], label: str = "label") -> DataFrame:
    """Per right-closed bin (open top bin above the last edge), in bin order: count, yes count, yes rate %."""
    spark = df.sparkSession
    binned = df.select(right_closed_bin(F.col(col), edges).alias("bin_index"), label)
    agg = binned.where(F.col("bin_index").isNotNull()).groupBy("bin_index").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(label).alias("yes_count")
    )
    bins = spark.createDataFrame(list(enumerate(labels)), "bin_index int, bin_label string")
    return bins.join(agg, "bin_index", "left").select(
        F.col("bin_index").cast("int"),
        "bin_label",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("yes_count"), F.lit(0)).cast("bigint").alias("yes_count"),
        ratio(F.lit(100.0) * F.col("yes_count"), F.col("row_count")).alias("yes_rate_pct"),
    )


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed); all bins present."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("_lo0"), F.max("v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    def edge(i):
        return F.col("_lo") + i * F.col("_w")

    guess = F.floor((F.col("v") - F.col("_lo")) / F.col("_w")).cast("int")
    adj = F.when(F.col("v") < edge(guess), guess - 1).when(F.col("v") >= edge(guess + 1), guess + 1).otherwise(guess)
    idx = F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1))
    counted = attach_row(vals, rng).select(idx.alias("bin_index")).groupBy("bin_index").agg(F.count(F.lit(1)).alias("row_count"))
    grid = attach_row(spark.range(bins).select(F.col("id").cast("int").alias("bin_index")), rng, how="left")
    return grid.join(counted, "bin_index", "left").select(
        "bin_index",
        edge(F.col("bin_index")).alias("bin_start"),
        F.when(F.col("bin_index") == bins - 1, F.col("_hi")).otherwise(edge(F.col("bin_index") + 1)).alias("bin_end"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def converter_stats(df: DataFrame, exposure: str = "campaign", label: str = "label") -> DataFrame:
    """Among positives: count, mean, median, min and max of the call count."""
    pos = df.where(F.col(label) == 1).select(F.col(exposure).alias("v"))
    base = pos.agg(
        F.count(F.lit(1)).cast("bigint").alias("converters"),
        F.avg("v").cast("double").alias("mean_calls"),
        F.min("v").cast("int").alias("min_calls"),
        F.max("v").cast("int").alias("max_calls"),
    )
    med = exact_quantiles(pos, [], "v", [0.5]).select(F.col("quantile").alias("median_calls"))
    return attach_row(base, med, how="left").select("converters", "mean_calls", "median_calls", "min_calls", "max_calls")


def rate_with_interval(df: DataFrame, group: str, label: str = "label", n_boot: int = 1000, seed: int = 42) -> DataFrame:
    """Positive rate per group with a 95% bootstrap interval.

    Resampling a group's n rows with replacement only changes how many positives are
    drawn, which is Binomial(n, rate); so Spark counts (n, positives) per group and each
    group's replicates are drawn from that count (work per group, not per row).
    """
    counts = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum(label).cast("bigint").alias("_pos")
    )

    def draw(batches):
        for pdf in batches:
            out = []
            for g, n, k in zip(pdf[group], pdf["n"], pdf["_pos"]):
                key = int.from_bytes(str(g).encode("utf-8")[:16].ljust(16, b"\0"), "little")
                rng = np.random.default_rng([seed, key & 0xFFFFFFFF, (key >> 32) & 0xFFFFFFFF, len(str(g))])
                rate = k / n
                reps = rng.binomial(int(n), rate, size=n_boot) / n
                lo, hi = np.percentile(reps, [2.5, 97.5])
                out.append((g, int(n), rate, min(float(lo), rate), max(float(hi), rate)))
            yield pd.DataFrame(out, columns=[group, "n", "rate", "lower", "upper"])

    schema = f"{group} string, n bigint, rate double, lower double, upper double"
    return counts.mapInPandas(draw, schema)


def feature_defaults(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], call_col: str = "campaign") -> DataFrame:
    """Kind, default and options per input: mode (ties to the smallest) and sorted options for
    categoricals; exact median for numerics; the call count's median truncated toward zero."""
    spark = df.sparkSession
    levels = category_levels(df, categorical)
    cats = levels.groupBy("column_name").agg(
        F.array_sort(F.collect_list("value")).alias("options"),
        F.min_by("value", F.struct((-F.col("value_count")).alias("c"), F.col("value").alias("v"))).alias("default_text"),
    )
    medians = exact_quantiles(stack_numeric(df, numeric), ["column_name"], "value", [0.5]).select(
        "column_name", F.col("quantile").alias("default_number")
    )
    order = spark.createDataFrame(
        [(c, "categorical") for c in categorical] + [(c, "numeric") for c in numeric], "feature string, kind string"
    )
    out = order.join(cats, order.feature == cats.column_name, "left").drop("column_name")
    out = out.join(medians, out.feature == medians.column_name, "left").drop("column_name")
    return out.select(
        "feature",
        "kind",
        "default_text",
        "default_number",
        "options",
        F.when(F.col("feature") == call_col, F.col("default_number").cast("int")).alias("call_default"),
    )


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Per column: exact interpolated quantiles as named columns; null when the column has no value."""
    qs = exact_quantiles(stack_numeric(df, cols), ["column_name"], "value", probs)
    wide = qs.groupBy("column_name").agg(*[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n) for q, n in zip(probs, names)])
    return df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string").join(wide, "column_name", "left")


def approx_quantile_table(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Per column in one pass: non-null count and sketch quantiles with rank error at most n / accuracy."""
    agg = df.agg(
        *[F.count(c).alias(f"_n_{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(f"_q_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n_{i}").cast("bigint").alias("n"),
                *[F.col(f"_q_{i}").getItem(j).alias(n) for j, n in enumerate(names)],
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))


def pearson(a: F.Column, b: F.Column) -> F.Column:
    """Pearson r over rows where both are present; null when either side has zero variance there.

    Written as a guarded ratio of population moments, since a plain ``corr`` divides by zero
    under ANSI mode when a column is constant.
    """
    a2 = F.when(b.isNotNull(), a.cast("double"))
    b2 = F.when(a.isNotNull(), b.cast("double"))
    den = F.sqrt(F.var_pop(a2) * F.var_pop(b2))
    r = F.try_divide(F.covar_pop(a2, b2), F.when(den > 0, den))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def target_correlation(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """Pearson r of each column with the label over rows where the column is present, ranked by |r|."""
    agg = df.agg(
        *[F.count(c).alias(f"_n_{i}") for i, c in enumerate(cols)],
        *[pearson(F.col(c), F.col(label)).alias(f"_r_{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_n_{i}").cast("bigint").alias("n"),
                F.col(f"_r_{i}").alias("r"),
            )
            for i, c in enumerate(cols)
        ]
    )
    long = agg.select(F.inline(rows))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("column_name").asc())
    return long.withColumn("abs_rank", F.row_number().over(w).cast("int"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered column pair over rows where both are present, diagonal included."""
    exprs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            if i == j:
                r = F.when(F.var_pop(F.col(a).cast("double")) > 0, F.lit(1.0))
            else:
                r = pearson(F.col(a), F.col(b))
            exprs.append(r.alias(f"_r_{i}_{j}"))
    agg = df.agg(*exprs)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r_{min(i, j)}_{max(i, j)}").alias("r"))
            for i, a in enumerate(cols)
            for j, b in enumerate(cols)
        ]
    )
    return agg.select(F.inline(rows))


def segment_lift(df: DataFrame, features: Sequence[str], label: str = "label", min_count: int = 80) -> DataFrame:
    """Per feature value with at least ``min_count`` rows: row_count, conversion and lift over the overall rate."""
    rates = conversion_rate_by(df, features, label, min_count=min_count)
    base = df.agg(ratio(F.sum(label), F.count(F.lit(1))).alias("_base"))
    return attach_row(rates, base).select(
        "feature",
        "value",
        F.col("rows").alias("row_count"),
        F.col("conversion_rate").alias("conversion"),
        ratio(F.col("conversion_rate"), F.col("_base")).alias("lift"),
    )


def paired_lift(df: DataFrame, left: Sequence[str], right: Sequence[str], label: str = "label", min_count: int = 80) -> DataFrame:
    """Conversion and lift of every pair of a ``left`` and a ``right`` column's values that ``min_count`` rows share.

    Every row is stacked into one line per pair of columns; lines are counted before the shuffle, so a common
    pair costs one row per task."""
    cells = [
        F.struct(F.lit(a).alias("a"), F.col(a).cast("string").alias("va"), F.lit(b).alias("b"), F.col(b).cast("string").alias("vb"))
        for a in left
        for b in right
    ]
    long = df.select(label, F.inline(F.array(*cells))).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    pairs = long.groupBy("a", "va", "b", "vb").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("yes")).where(F.col("n") >= min_count)
    base = df.agg(ratio(F.sum(label), F.count(F.lit(1))).alias("_base"))
    rate = ratio(F.col("yes"), F.col("n"))
    return attach_row(pairs, base).select("a", "va", "b", "vb", "n", rate.alias("rate"), ratio(rate, F.col("_base")).alias("lift"))


def top_by(df: DataFrame, k: int, order_cols: Sequence[F.Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in the given order, numbered from 1 (a small result table)."""
    top = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def group_overview(contacts: DataFrame, runs: DataFrame, key: str = "campaign_id", late_days: int = 7) -> DataFrame:
    """Per campaign run: contacts, distinct clients, conversions, rate, plan ratio and late-loaded rows."""
    late = F.col("loaded_at") > F.col("contact_ts") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    agg = contacts.groupBy(key).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct("client_id").alias("clients"),
        F.sum("label").alias("conversions"),
        F.count_if(late).alias("late_rows"),
    )
    return runs.join(agg, key, "left").select(
        key,
        "campaign_code",
        "product",
        F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(F.col("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        ratio(F.col("conversions"), F.col("contacts")).alias("conversion_rate"),
        ratio(F.coalesce(F.col("contacts"), F.lit(0)), F.col("planned_contacts")).alias("plan_ratio"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
    )
