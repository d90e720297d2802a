"""What a score really stands for: the non-decreasing conversion rate that fits the outcomes best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callwise.session import scratch_path


def pools(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """For scores in rising order, where the pool of each begins: neighbours whose rates do not rise are pooled."""
    starts: list[int] = []
    sums: list[tuple[int, int]] = []
    for start, (n, yes) in enumerate(zip(rows.tolist(), positives.tolist())):
        while sums and sums[-1][1] * n >= yes * sums[-1][0]:
            before = sums.pop()
            n, yes, start = n + before[0], yes + before[1], starts.pop()
        starts.append(start)
        sums.append((n, yes))
    return np.repeat(starts, np.diff([*starts, len(rows)])).astype(np.int64)


def calibrate(scored: DataFrame, slices: int | None = None) -> DataFrame:
    """(model, score, scored_rows, positives, calibrated) from rows of model, score and a 0/1 label.

    ``calibrated`` is each model's isotonic regression of the label on the score. The distinct scores are cut
    into ranges (``slices``, by default the session's shuffle partitions) that tasks pool on their own; one task
    for each model then pools the pools. With 0/1 labels, n rows leave at most about n^(2/3) pools with rising
    rates in a range, so that table stays small. Scores that are null or not finite are left out.
    """
    spark = scored.sparkSession
    finite = scored.where(F.abs("score") < float("inf"))
    counts = finite.groupBy("model", "score").agg(F.count(F.lit(1)).alias("scored_rows"), F.sum("label").cast("long").alias("positives"))
    ranges = counts.repartitionByRange(*([slices] if slices else []), "model", "score").withColumn("slice", F.spark_partition_id())
    by_slice = scratch_path(spark, "scores-by-range")
    ranges.write.parquet(by_slice)

    def pool_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["model", "score"], ignore_index=True)
        own = [part.index[0] + pools(part["scored_rows"], part["positives"]) for _, part in pdf.groupby("model", dropna=False)]
        return pdf.assign(pool=np.concatenate(own))

    def pool_model(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("low", ignore_index=True)
        sums = pdf.groupby(pools(pdf["n"], pdf["yes"]))[["n", "yes"]].transform("sum")
        return pdf[["slice", "pool"]].assign(calibrated=sums["yes"] / sums["n"])

    stored = spark.read.schema(ranges.schema).parquet(by_slice)
    pooled = stored.groupBy("slice").applyInPandas(pool_slice, ranges.schema.add("pool", "long"))
    path = scratch_path(spark, "pooled-scores")
    pooled.write.parquet(path)
    pooled = spark.read.schema(pooled.schema).parquet(path)
    sums = pooled.groupBy("model", "slice", "pool").agg(F.min("score").alias("low"), F.sum("scored_rows").alias("n"), F.sum("positives").alias("yes"))
    values = sums.groupBy("model").applyInPandas(pool_model, "slice int, pool long, calibrated double")
    return pooled.join(values, ["slice", "pool"]).select("model", "score", "scored_rows", "positives", "calibrated")
