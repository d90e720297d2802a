"""Evaluation of scored rows: confusion counts, metrics, exact AUC and ROC, lift and capacity.

Every function takes a table with group columns (such as the model), a 0/1 label and a
score, so each can be checked without a fitted model. Ranking work goes through the
distributed running sums over distinct scores, never a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.functions.columns import f1, ratio, ratio_or_zero
from callwise.functions.ranking import exact_quantiles, global_rank, running_sums


def _cells(label: F.Column, predicted: F.Column):
    return [
        F.count_if((label == 0) & ~predicted).cast("bigint").alias("tn"),
        F.count_if((label == 0) & predicted).cast("bigint").alias("fp"),
        F.count_if((label == 1) & ~predicted).cast("bigint").alias("fn"),
        F.count_if((label == 1) & predicted).cast("bigint").alias("tp"),
    ]


def confusion_matrix(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """tn, fp, fn, tp per group with predicted = score >= threshold; empty cells are 0."""
    predicted = F.col(score) >= F.lit(float(threshold))
    return df.groupBy(*group_cols).agg(*_cells(F.col(label), predicted))


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 from confusion counts (0 for zero denominators)."""
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return cells.select(
        "*",
        n.cast("bigint").alias("n"),
        ratio_or_zero(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1(precision, recall).alias("f1"),
    )


def binary_metrics(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    cells = confusion_matrix(df, group_cols, label, score, threshold)
    return metrics_from_cells(cells).select(*group_cols, "n", "accuracy", "precision", "recall", "f1")


def classification_report(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Per group: rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision, recall, f1, support."""
    c = confusion_matrix(df, group_cols, label, score, threshold)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    acc = ratio_or_zero(tp + tn, n)
    rows = F.array(
        F.struct(F.lit("0").alias("entry"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("entry"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"), s1.alias("support")),
        F.struct(
            F.lit("accuracy").alias("entry"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            acc.alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("macro avg").alias("entry"),
            ((p0 + p1) / 2).alias("precision"),
            ((r0 + r1) / 2).alias("recall"),
            ((f1_0 + f1_1) / 2).alias("f1"),
            n.alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("entry"),
            ratio_or_zero(p0 * s0 + p1 * s1, n).alias("precision"),
            ratio_or_zero(r0 * s0 + r1 * s1, n).alias("recall"),
            ratio_or_zero(f1_0 * s0 + f1_1 * s1, n).alias("f1"),
            n.alias("support"),
        ),
    )
    return c.select(*group_cols, F.inline(rows)).withColumn("support", F.col("support").cast("bigint"))


def score_counts(df: DataFrame, group_cols: Sequence[str], label: str, score: str) -> DataFrame:
    """Per (group, distinct score): positives and negatives, combined map-side."""
    return df.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("_pos"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("_neg"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact AUC per group with ties counted one half: n_pos, n_neg, auc (null when a class is empty).

    Counts per distinct score, running negatives in ascending score order, then
    sum(pos * (neg below + neg equal / 2)) / (P * N).
    """
    group_cols = list(group_cols)
    counts = score_counts(df, group_cols, label, score)
    cum = running_sums(counts, group_cols, [F.col("_score").asc()], ["_neg"], F.col("_score"))
    return cum.groupBy(*group_cols).agg(
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_cum") - F.col("_neg") / F.lit(2.0))).alias("_wins"),
    ).select(
        *group_cols,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"),
    )


def roc_curve(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group, one (threshold, fpr, tpr) per distinct score plus a (+inf, 0, 0) start row."""
    group_cols = list(group_cols)
    counts = score_counts(df, group_cols, label, score)
    cum = running_sums(counts, group_cols, [F.col("_score").desc()], ["_pos", "_neg"], -F.col("_score"))
    totals = counts.groupBy(*group_cols).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = cum.join(F.broadcast(totals), on=group_cols, how="inner").select(
        *group_cols,
        F.col("_score").cast("double").alias("threshold"),
        ratio_or_zero(F.col("_neg_cum"), F.col("_N")).alias("fpr"),
        ratio_or_zero(F.col("_pos_cum"), F.col("_P")).alias("tpr"),
    )
    start = totals.select(*group_cols, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(start)


def bins_from_edges(df: DataFrame, edges: DataFrame, group_cols: Sequence[str], score: str) -> DataFrame:
    """decile = max(0, count of distinct edges strictly below the score - 1); ``edges`` holds ``_edges`` per group."""
    joined = df.join(F.broadcast(edges), on=list(group_cols), how="inner")
    below = F.size(F.filter(F.array_distinct(F.col("_edges")), lambda e: e < F.col(score)))
    return joined.withColumn("decile", F.greatest(F.lit(0), below - 1).cast("int")).drop("_edges")


def lift_table(binned: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    group_cols = list(group_cols)
    per_bin = binned.groupBy(*group_cols, "decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    )
    base = per_bin.groupBy(*group_cols).agg((F.sum("positives") / F.sum("rows")).alias("_base"))
    return per_bin.join(F.broadcast(base), on=group_cols, how="inner").select(
        *group_cols,
        "decile",
        "rows",
        "positives",
        ratio(F.col("positives"), F.col("rows")).alias("response_rate"),
        ratio(ratio(F.col("positives"), F.col("rows")), F.col("_base")).alias("lift"),
    )


DECILE_PROBS = [i / 10 for i in range(11)]


def decile_lift(df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", q: int = 10) -> DataFrame:
    """Response rate and lift per quantile bin; edges are exact interpolated quantiles, repeats kept once."""
    probs = [i / q for i in range(q + 1)]
    qs = exact_quantiles(df, group_cols, score, probs)
    edges = qs.groupBy(*group_cols).agg(F.array_sort(F.collect_list("quantile")).alias("_edges"))
    return lift_table(bins_from_edges(df, edges, group_cols, score), group_cols, label)


def approx_decile_lift(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", q: int = 10, accuracy: int = 10000
) -> DataFrame:
    """Decile lift with edges from a one-pass quantile sketch (rank error at most n / accuracy).

    The outer edges are the exact minimum and maximum; inner edges are values present in the data.
    """
    probs = [i / q for i in range(1, q)]
    edges = df.groupBy(*group_cols).agg(
        F.min(score).alias("_lo"),
        F.percentile_approx(score, probs, accuracy).alias("_mid"),
        F.max(score).alias("_hi"),
    ).select(*group_cols, F.array_sort(F.concat(F.array("_lo"), "_mid", F.array("_hi"))).alias("_edges"))
    return lift_table(bins_from_edges(df, edges, group_cols, score), group_cols, label)


def capacity_cutoff(
    df: DataFrame, group_cols: Sequence[str], label: str = "label", score: str = "score", capacity: float = 0.2
) -> DataFrame:
    """Cutoff at the interpolated (1 - capacity) quantile; call every row scoring at or above it."""
    group_cols = list(group_cols)
    cut = exact_quantiles(df, group_cols, score, [1.0 - capacity]).select(*group_cols, F.col("quantile").alias("cutoff"))
    joined = df.join(F.broadcast(cut), on=group_cols, how="inner")
    called = F.col(score) >= F.col("cutoff")
    agg = joined.groupBy(*group_cols, "cutoff").agg(
        F.count_if(called).cast("bigint").alias("called"),
        F.count_if(called & (F.col(label) == 1)).cast("bigint").alias("called_positives"),
        F.count_if(F.col(label) == 1).alias("_positives"),
    )
    return agg.select(
        *group_cols,
        "cutoff",
        "called",
        "called_positives",
        ratio_or_zero(F.col("called_positives"), F.col("called")).alias("precision"),
        ratio_or_zero(F.col("called_positives"), F.col("_positives")).alias("recall"),
    )


def threshold_sweep(
    df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float], label: str = "label", score: str = "score"
) -> DataFrame:
    """Confusion counts and per-class metrics at every threshold, in one grouped pass."""
    group_cols = list(group_cols)
    exploded = df.select(*group_cols, label, score, F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    predicted = F.col(score) >= F.col("threshold")
    c = exploded.groupBy(*group_cols, "threshold").agg(*_cells(F.col(label), predicted))
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    return c.select(
        *group_cols,
        "threshold",
        "tn",
        "fp",
        "fn",
        "tp",
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        f1(p1, r1).alias("f1_1"),
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        f1(p0, r0).alias("f1_0"),
    )


def call_list(df: DataFrame, group_cols: Sequence[str], key: str, score: str = "score") -> DataFrame:
    """Every row ranked within its group by descending score, ties by ascending key; with cumulative share.

    rank = rows of the group scoring higher (running sums over the distinct scores) + the
    row's position among rows with the same score (ranked by key, sliced on the key), so a
    score value shared by a large share of the rows is still spread over many tasks.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, score).agg(F.count(F.lit(1)).alias("_n"))
    above = running_sums(counts, group_cols, [F.col(score).desc()], ["_n"], -F.col(score)).select(
        *group_cols, score, (F.col("_n_cum") - F.col("_n")).alias("_above")
    )
    within = global_rank(df, [*group_cols, score], [F.col(key).asc()], F.col(key), rank_col="_within")
    sizes = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    ranked = within.join(above, [*group_cols, score]).join(F.broadcast(sizes), group_cols)
    return ranked.select(
        *df.columns,
        (F.col("_above") + F.col("_within")).cast("bigint").alias("call_rank"),
        ((F.col("_above") + F.col("_within")) / F.col("_size")).alias("cum_share"),
    )
