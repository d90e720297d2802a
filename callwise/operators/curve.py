"""Response curve by call count and the stop rules read from it.

Everything after the first aggregation runs on the curve, one row per distinct call
count, so the contact table is scanned and shuffled (partially aggregated) once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.functions.columns import ratio
from callwise.functions.scalars import attach_row
from callwise.presets import ADVICE_PROBES, REDUCTION_PCTS


def call_counts(df: DataFrame, exposure: str = "campaign", label: str = "label") -> DataFrame:
    """Unfiltered curve: per exposure value (null kept as its own row), rows and positives."""
    return df.groupBy(F.col(exposure).cast("int").alias("calls")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.sum(F.col(label)).cast("bigint").alias("yes_count"),
    )


def response_curve(
    df: DataFrame, exposure: str = "campaign", label: str = "label", min_support: int = 10
) -> DataFrame:
    """``(calls, total, yes_count, conversion_rate)`` per call count with at least ``min_support`` rows."""
    return supported(call_counts(df, exposure, label), min_support)


def supported(counts: DataFrame, min_support: int = 10) -> DataFrame:
    return counts.where(F.col("calls").isNotNull() & (F.col("total") >= min_support)).select(
        "calls", "total", "yes_count", ratio(F.col("yes_count"), F.col("total")).alias("conversion_rate")
    )


def peak_exposure(curve: DataFrame) -> DataFrame:
    """The point with the highest rate; ties go to the fewest calls. Empty for an empty curve."""
    return curve.orderBy(F.col("conversion_rate").desc(), F.col("calls").asc()).limit(1)


def _peak_scalars(curve: DataFrame) -> DataFrame:
    return peak_exposure(curve).select(
        F.col("calls").alias("peak_calls"), F.col("conversion_rate").alias("peak_rate")
    )


def first_drop_below_peak(curve: DataFrame, fraction: float = 0.5) -> DataFrame:
    """First point after the peak whose rate is strictly below ``fraction`` of the peak rate."""
    with_peak = attach_row(curve, _peak_scalars(curve))
    return (
        with_peak.where(
            (F.col("calls") > F.col("peak_calls"))
            & (F.col("conversion_rate") < F.lit(float(fraction)) * F.col("peak_rate"))
        )
        .orderBy("calls")
        .limit(1)
        .select("calls", "conversion_rate", "peak_calls", "peak_rate")
    )


def hard_stop(curve: DataFrame, floor: float = 0.01) -> DataFrame:
    """First point anywhere on the curve with a rate strictly below ``floor``."""
    return (
        curve.where(F.col("conversion_rate") < F.lit(float(floor)))
        .orderBy("calls")
        .limit(1)
        .select("calls", "conversion_rate")
    )


def reduction_thresholds(curve: DataFrame, pcts: Sequence[int] = REDUCTION_PCTS) -> DataFrame:
    """Per drop percentage: target rate, first post-peak crossing below it and the advised last call."""
    spark = curve.sparkSession
    targets = attach_row(spark.createDataFrame([(int(p),) for p in pcts], "pct int"), _peak_scalars(curve), how="left")
    targets = targets.withColumn("target_rate", F.col("peak_rate") * (F.lit(1.0) - F.col("pct") / F.lit(100.0)))
    points = curve.select(F.col("calls").alias("_c"), F.col("conversion_rate").alias("_r"))
    crossings = targets.join(
        points, on=(F.col("_c") > F.col("peak_calls")) & (F.col("_r") < F.col("target_rate")), how="left"
    )
    first = crossings.groupBy("pct", "target_rate").agg(
        F.min("_c").alias("crossing_calls"), F.min_by("_r", "_c").alias("crossing_rate")
    )
    return first.select(
        F.col("pct").cast("int"),
        "target_rate",
        F.col("crossing_calls").cast("int"),
        "crossing_rate",
        (F.col("crossing_calls") - 1).cast("int").alias("stop_after"),
    )


def before_after_peak(counts: DataFrame, curve: DataFrame) -> DataFrame:
    """Contacts at or before the peak call count against those after it (every row counts).

    ``counts`` is the unfiltered per-call table of :func:`call_counts`; ``curve`` gives the peak.
    """
    tagged = attach_row(counts, _peak_scalars(curve), how="left").withColumn(
        "side", F.when(F.col("calls") <= F.col("peak_calls"), F.lit("before")).otherwise(F.lit("after"))
    )
    sides = tagged.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("side") == s, F.col(c))), F.lit(0)).cast("bigint").alias(f"{s}_{c}")
            for s in ("before", "after")
            for c in ("total", "yes_count")
        ]
    )
    rates = sides.select(
        "*",
        ratio(F.col("before_yes_count"), F.col("before_total")).alias("before_rate"),
        ratio(F.col("after_yes_count"), F.col("after_total")).alias("after_rate"),
    ).withColumn("gap", F.col("before_rate") - F.col("after_rate"))
    rates = rates.withColumn("relative_drop", ratio(F.col("gap"), F.col("before_rate")))
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("side"),
                F.col(f"{s}_total").alias("total"),
                F.col(f"{s}_yes_count").alias("yes_count"),
                F.col(f"{s}_rate").alias("rate"),
            )
            for s in ("before", "after")
        ]
    )
    return rates.select(F.explode(rows).alias("s"), "gap", "relative_drop").select(
        "s.side", "s.total", "s.yes_count", "s.rate", "gap", "relative_drop"
    )


def polynomial_trend(counts: DataFrame, degree: int = 3, max_x: int = 20) -> DataFrame:
    """Least-squares polynomial of the rate on call count over the unfiltered points up to ``max_x``.

    The normal equations come from one aggregate of power sums over the points (at most
    ``max_x + 1`` rows of a small table); only the moment matrix reaches the driver.
    """
    pts = counts.where(F.col("calls").isNotNull() & (F.col("calls") <= max_x)).select(
        "calls", (F.col("yes_count") / F.col("total")).alias("observed_rate")
    )
    x = F.col("calls").cast("double")
    yv = F.col("observed_rate")
    moments = pts.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.pow(x, k)).alias(f"sx{k}") for k in range(1, 2 * degree + 1)],
        *[F.sum(F.pow(x, k) * yv).alias(f"sxy{k}") for k in range(0, degree + 1)],
        F.sum(yv * yv).alias("syy"),
    ).first()
    n = int(moments["n"])
    if n == 0:
        coef = np.zeros(degree + 1)
    else:
        sx = [float(n)] + [float(moments[f"sx{k}"]) for k in range(1, 2 * degree + 1)]
        a = np.array([[sx[i + j] for j in range(degree + 1)] for i in range(degree + 1)])
        b = np.array([float(moments[f"sxy{k}"]) for k in range(degree + 1)])
        coef = np.linalg.lstsq(a, b, rcond=None)[0]
    fitted = sum(F.lit(float(c)) * F.pow(x, k) for k, c in enumerate(coef))
    with_fit = pts.withColumn("fitted_rate", fitted.cast("double"))
    fit_stats = with_fit.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.pow(F.col("observed_rate") - F.col("fitted_rate"), 2)).alias("_sse"),
        F.var_pop("observed_rate").alias("_var"),
    ).select(
        F.when((F.col("_n") >= 5) & (F.col("_var") > 0), F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("_n"))).alias("r2")
    )
    return attach_row(with_fit, fit_stats).select(F.col("calls").cast("int"), "observed_rate", "fitted_rate", "r2")


def advice_tier(calls, peak_calls, reduction):
    before = calls <= peak_calls
    return (
        F.when(calls == peak_calls, F.lit("optimal"))
        .when(reduction <= 5, F.lit("close to optimal"))
        .when(reduction <= 15, F.lit("still high"))
        .when(before, F.lit("building toward peak"))
        .when(reduction <= 29, F.lit("not recommended"))
        .when(reduction <= 36, F.lit("consider stopping"))
        .otherwise(F.lit("stop"))
    )


def call_advice(
    counts: DataFrame,
    curve: DataFrame,
    intercept: float,
    slope: float,
    probes: Sequence[int] = ADVICE_PROBES,
) -> DataFrame:
    """Per probe call count: side of the peak, model probability, observed rate, drop from peak and tier.

    The observed rate comes from the unfiltered per-call table (0.0 when the count has no
    rows); the model is the logistic ``sigmoid(intercept + slope * calls)``.
    """
    spark = counts.sparkSession
    probe_df = spark.createDataFrame([(int(p),) for p in probes], "calls int")
    observed = counts.where(F.col("calls").isNotNull()).select(
        "calls", (F.col("yes_count") / F.col("total")).alias("_obs")
    )
    joined = probe_df.join(F.broadcast(observed), on="calls", how="left")
    joined = attach_row(joined, _peak_scalars(curve), how="left")
    obs = F.coalesce(F.col("_obs"), F.lit(0.0))
    reduction = F.when(
        F.col("peak_rate") == 0, F.lit(0.0)
    ).otherwise(F.lit(100.0) * (F.col("peak_rate") - obs) / F.col("peak_rate"))
    z = F.lit(float(intercept)) + F.lit(float(slope)) * F.col("calls").cast("double")
    return joined.select(
        "calls",
        F.when(F.col("calls") <= F.col("peak_calls"), F.lit("before peak")).otherwise(F.lit("after peak")).alias("side"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("model_prob"),
        obs.alias("observed_rate"),
        reduction.alias("reduction_pct"),
        advice_tier(F.col("calls"), F.col("peak_calls"), reduction).alias("advice"),
    )


def probability_curve(spark, intercept: float, slope: float, max_calls: int = 20) -> DataFrame:
    """The logistic call-count model's P(yes) at each call count from 1 to ``max_calls``."""
    z = F.lit(float(intercept)) + F.lit(float(slope)) * F.col("id").cast("double")
    return spark.range(1, max_calls + 1).select(
        F.col("id").cast("int").alias("calls"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("prob")
    )


def response_curve_by_group(
    df: DataFrame, group: str, exposure: str = "campaign", label: str = "label", min_support: int = 10
) -> DataFrame:
    """The supported curve per group value, with each group's own peak flagged.

    The peak flag ranks within a group's curve, which has one row per call count, so
    the window partitions are small whatever the group's share of contacts.
    """
    from pyspark.sql import Window

    counts = df.groupBy(F.col(group), F.col(exposure).cast("int").alias("calls")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.sum(F.col(label)).cast("bigint").alias("yes_count"),
    )
    curve = counts.where(F.col("calls").isNotNull() & (F.col("total") >= min_support)).withColumn(
        "conversion_rate", ratio(F.col("yes_count"), F.col("total"))
    )
    w = Window.partitionBy(group).orderBy(F.col("conversion_rate").desc(), F.col("calls").asc())
    return curve.withColumn("is_peak", F.row_number().over(w) == 1).select(
        group, "calls", "total", "yes_count", "conversion_rate", "is_peak"
    )
