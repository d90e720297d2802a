"""Attach a one-row table (a peak, a base rate, a cutoff) to every row of another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Every row of ``df`` with the columns of ``one_row`` (at most one row) beside it.

    The single row is broadcast and matched on a constant key, so the large side is
    streamed once without a shuffle. With ``how='left'`` an empty ``one_row`` yields nulls.
    """
    key = "_attach_key"
    left = df.withColumn(key, F.lit(0))
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return left.join(right, on=key, how=how).drop(key)
