"""Distributed ranks and running sums on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from callwise.functions.ranking import global_rank, slice_of


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(2)
    return [(rng.choice(["a", "b", None]), rng.random(), i) for i in range(4000)]


@pytest.mark.parametrize("slices", [4, 1000])
def test_ranks_do_not_depend_on_the_number_of_slices(spark, rows, slices):
    table = spark.createDataFrame(rows, "g string, x double, i int")
    found = global_rank(table, ["g"], [F.col("x").asc()], F.col("x"), slices=slices)
    want = {}
    for g in ("a", "b", None):
        want |= {i: rank for rank, (_, i) in enumerate(sorted((x, i) for own, x, i in rows if own == g), 1)}
    assert {r["i"]: r["rank"] for r in found.collect()} == want


def test_slice_numbers_count_the_cut_points(spark):
    bounds = [3 * i for i in range(130)]
    found = spark.range(-5, 400).withColumn("x", F.when(F.col("id") < 399, F.col("id"))).select("x", slice_of(F.col("x"), bounds).alias("s")).collect()
    assert all(r["s"] == (0 if r["x"] is None else sum(b <= r["x"] for b in bounds)) for r in found)
