"""Edge cases of bins, defaults, histograms and the bootstrap interval."""

import math

import numpy as np
from pyspark.sql import functions as F

from callwise.operators import profile as P
from callwise.presets import AGE_EDGES, AGE_LABELS, CALL_EDGES, CALL_LABELS


def test_age_bins_are_left_closed(spark):
    df = spark.createDataFrame([(a,) for a in [17, 18, 25, 65, 99, 100]], "age int")
    got = [r[0] for r in df.select(P.binned_label(F.col("age"), AGE_EDGES, AGE_LABELS)).collect()]
    assert got == [None, "18-25", "26-35", "66-75", "76+", None]


def test_call_bins_are_right_closed_with_open_top(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 4, 5, 6, 20, 21]], "campaign int")
    idx = [r[0] for r in df.select(P.right_closed_bin(F.col("campaign"), CALL_EDGES)).collect()]
    labels = [None if i is None else CALL_LABELS[i] for i in idx]
    assert labels == [None, "1 contact", "4-5 contacts", "4-5 contacts", "6-10 contacts", "11-20 contacts", "21+ contacts"]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("b", 3), ("a", 4)], "job string, campaign int")
    row = {r["feature"]: r for r in P.feature_defaults(df, ["job"], ["campaign"]).collect()}
    assert row["job"]["default_text"] == "a"
    assert row["job"]["options"] == ["a", "b"]
    assert row["campaign"]["default_number"] == 2.5 and row["campaign"]["call_default"] == 2


def test_histogram_counts_every_value_and_closes_last_bin(spark):
    ages = [20, 21, 21, 35, 50, 50, 77, 80]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    h = P.histogram(df, "age", 30).orderBy("bin_index").toPandas()
    assert len(h) == 30 and h["row_count"].sum() == len(ages)
    counts, _ = np.histogram(ages, bins=30)
    assert list(h["row_count"]) == list(counts)
    one = P.histogram(spark.createDataFrame([(5,), (5,)], "age int"), "age", 30).toPandas()
    assert one["row_count"].sum() == 2 and one["bin_start"].min() == 4.5


def test_bootstrap_interval_brackets_rate_within_tolerance(spark):
    rows = [("a", 1 if i < 30 else 0) for i in range(200)] + [("b", 0)] * 50
    df = spark.createDataFrame(rows, "job string, label int")
    got = {r["job"]: r for r in P.rate_with_interval(df, "job").collect()}
    a = got["a"]
    s = math.sqrt(a["rate"] * (1 - a["rate"]) / a["n"])
    assert abs(a["lower"] - (a["rate"] - 1.96 * s)) <= 0.5 * s + 0.002
    assert abs(a["upper"] - (a["rate"] + 1.96 * s)) <= 0.5 * s + 0.002
    assert got["b"]["lower"] == got["b"]["upper"] == 0.0
    again = {r["job"]: r for r in P.rate_with_interval(df.repartition(3), "job").collect()}
    assert again["a"]["lower"] == a["lower"] and again["a"]["upper"] == a["upper"]


def test_correlation_matrix_is_symmetric_with_unit_diagonal(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=50)
    rows = [(float(a), float(a * 2 + b), 1.0) for a, b in zip(x, rng.normal(size=50))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r["col_a"], r["col_b"]): r["r"] for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "a")] == 1.0 and m[("c", "c")] is None
    assert math.isclose(m[("a", "b")], m[("b", "a")])
    assert math.isclose(m[("a", "b")], np.corrcoef(x, [r[1] for r in rows])[0, 1], rel_tol=1e-9)


def test_float_text_matches_python(spark):
    from callwise.functions.columns import float_text

    vals = [17.0, -1.0, 2.7, 0.0001, 0.00025, 1e-5, 12345678.5, 1e7, 1e16, 4963.6, 0.001, float("nan"), float("inf"), 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(float_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in vals]
