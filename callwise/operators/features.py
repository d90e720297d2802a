"""Feature preparation: category vocabularies, slot names, standardisation, class weights, PCA."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from callwise.functions.scalars import attach_row


def all_present(cols: Sequence[str]) -> F.Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def stack_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), value_name: str = "value") -> DataFrame:
    """Long form: one row per input row and column, ``column_name`` and the value as text."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(value_name)) for c in cols])
    return df.select(*keep, F.inline(pairs))


def category_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null stored value: ``value_count``, rows holding it.

    One scan: the columns are stacked into (column_name, value) pairs and counted with a
    partial aggregate, so a hot value is combined map-side before the shuffle.
    """
    return (
        stack_columns(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("value_count"))
    )


def feature_slots(levels: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Slot table of the encoded vector: categorical levels by column order then code-point order, then numerics.

    ``levels`` is the vocabulary (one row per column and level), so the ordering window
    runs over a table whose size is the vocabulary, not the data.
    """
    spark = levels.sparkSession
    order = spark.createDataFrame(
        [(c, i) for i, c in enumerate(categorical)] + [(c, len(categorical) + i) for i, c in enumerate(numeric)],
        "column_name string, _col_order int",
    )
    cats = levels.where(F.col("column_name").isin(list(categorical))).select("column_name", F.col("value").alias("level"))
    nums = spark.createDataFrame([(c,) for c in numeric], "column_name string").withColumn("level", F.lit(None).cast("string"))
    allslots = cats.unionByName(nums).join(F.broadcast(order), on="column_name")
    w = Window.orderBy("_col_order", F.col("level").asc_nulls_first())
    return allslots.select(
        (F.row_number().over(w) - 1).cast("int").alias("slot"),
        F.when(F.col("level").isNull(), F.col("column_name"))
        .otherwise(F.concat_ws("_", F.col("column_name"), F.col("level")))
        .alias("name"),
        F.col("column_name").alias("source_column"),
        "level",
    )


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over its non-null values (deviation 0 becomes 1)."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        m = row[f"m_{i}"]
        s = row[f"s_{i}"]
        out[c] = (float(m) if m is not None else 0.0, float(s) if s not in (None, 0.0) else 1.0)
    return out


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """``prefix + c`` = (c - mean) / population deviation, statistics over all rows of ``df``.

    The statistics are one aggregate row attached by broadcast, so no value reaches the driver.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols],
    )
    joined = attach_row(df, stats)
    return joined.select(
        *keep,
        *[
            (
                (F.col(c) - F.col(f"_m_{c}"))
                / F.when((F.col(f"_s_{c}") == 0) | F.col(f"_s_{c}").isNull(), F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
            ).alias(f"{prefix}{c}")
            for c in cols
        ],
    )


def scale_only(df: DataFrame, cols: Sequence[str], deviations: dict[str, float]) -> DataFrame:
    """Each of ``cols`` divided by its deviation, not centred, so that zeros stay zero."""
    return df.withColumns({c: F.col(c).cast("double") / F.lit(deviations[c]) for c in cols})


def sparse_vectors(df: DataFrame, slots: Sequence[Row], deviations: dict[str, float], keep: Sequence[str]) -> DataFrame:
    """``keep``, and each row as the ascending ``slots`` that are not zero and their ``values``.

    ``slots`` are rows of :func:`feature_slots`. A level has 1 in its slot and an unseen level or a null none;
    numbers are divided by their deviation."""
    levels: dict[str, list] = {}
    for s in slots:
        if s["level"] is not None:
            levels.setdefault(s["source_column"], []).extend([F.lit(s["level"]), F.lit(s["slot"])])
    numbers = {s["source_column"]: s["slot"] for s in slots if s["level"] is None}
    cells = [F.struct(F.element_at(F.create_map(*pairs), F.col(c)).alias("slot"), F.lit(1.0).alias("value")) for c, pairs in levels.items()]
    cells += [F.struct(F.lit(slot).alias("slot"), F.col(c).alias("value")) for c, slot in numbers.items()]
    filled = F.filter(F.array(*cells), lambda x: x["slot"].isNotNull() & (x["value"] != 0))
    rows = scale_only(df, list(numbers), deviations).select(*keep, filled.alias("_cells"))
    return rows.select(*keep, F.col("_cells.slot").alias("slots"), F.col("_cells.value").alias("values"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weight n / (2 * rows of the class) per label present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    return attach_row(counts, total).select(
        F.col(label).cast("int").alias("label"),
        "rows",
        (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    )


def pca_projection(df: DataFrame, cols: Sequence[str], key: str, k: int = 2) -> DataFrame:
    """Scores on the first ``k`` principal components of the standardised columns, and explained shares.

    The covariance of the standardised data is a d x d matrix built by one aggregate of
    cross products (d is the number of columns); only that matrix reaches the driver for
    the eigen-decomposition. Each component is signed so its largest-magnitude loading is
    positive.
    """
    rows = df.where(all_present(cols))
    stats = scaling_stats(rows, cols)
    z = [((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])) for c in cols]
    zs = rows.select(key, *[z[i].alias(f"_z{i}") for i in range(len(cols))])
    d = len(cols)
    agg = zs.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"c_{i}_{j}") for i in range(d) for j in range(i, d)],
    ).first()
    n = int(agg["n"])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            v = float(agg[f"c_{i}_{j}"] or 0.0) / max(n, 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = vals[order]
    vecs = vecs[:, order]
    total = float(vals.sum()) if vals.sum() > 0 else 1.0
    out_cols = []
    for comp in range(k):
        v = vecs[:, comp]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        score = sum(F.lit(float(v[i])) * F.col(f"_z{i}") for i in range(d))
        out_cols.append(score.alias(f"pc{comp + 1}"))
    for comp in range(k):
        out_cols.append(F.lit(float(vals[comp] / total)).alias(f"evr{comp + 1}"))
    return zs.select(key, *out_cols)
