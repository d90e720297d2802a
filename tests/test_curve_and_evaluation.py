"""Hand-built fixtures for the response curve, stop rules and score evaluation."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from callwise.operators import curve as C
from callwise.operators import evaluation as E

# Calls 1..7 with (total, yes) counts; 6 calls lacks support.
CURVE_COUNTS = {1: (100, 10), 2: (100, 20), 3: (100, 20), 4: (100, 16), 5: (100, 9), 6: (5, 5), 7: (20, 0)}


@pytest.fixture(scope="module")
def calls_df(spark):
    rows = []
    for calls, (total, yes) in CURVE_COUNTS.items():
        rows += [(calls, 1)] * yes + [(calls, 0)] * (total - yes)
    return spark.createDataFrame(rows, "campaign int, label int")


def test_peak_ties_go_to_fewer_calls(calls_df):
    peak = C.peak_exposure(C.response_curve(calls_df)).first()
    assert (peak["calls"], peak["conversion_rate"]) == (2, 0.2)


def test_stop_rules(calls_df):
    curve = C.response_curve(calls_df)
    assert C.first_drop_below_peak(curve, 0.5).first()["calls"] == 5
    assert C.hard_stop(curve, 0.01).first()["calls"] == 7
    got = {r["pct"]: r["crossing_calls"] for r in C.reduction_thresholds(curve).collect()}
    assert got == {5: 4, 15: 4, 29: 5, 36: 5}
    stops = {r["pct"]: r["stop_after"] for r in C.reduction_thresholds(curve).collect()}
    assert stops == {5: 3, 15: 3, 29: 4, 36: 4}


def test_empty_curve_gives_no_peak_and_null_crossings(spark):
    empty = spark.createDataFrame([(1, 0)] * 3, "campaign int, label int")
    curve = C.response_curve(empty)
    assert C.peak_exposure(curve).count() == 0
    rows = C.reduction_thresholds(curve).collect()
    assert len(rows) == 4 and all(r["crossing_calls"] is None for r in rows)


def test_before_after_counts_every_row(calls_df):
    counts = C.call_counts(calls_df)
    rows = {r["side"]: r for r in C.before_after_peak(counts, C.supported(counts)).collect()}
    assert (rows["before"]["total"], rows["before"]["yes_count"]) == (200, 30)
    assert (rows["after"]["total"], rows["after"]["yes_count"]) == (325, 50)
    gap = 30 / 200 - 50 / 325
    assert math.isclose(rows["before"]["gap"], gap)
    assert math.isclose(rows["after"]["relative_drop"], gap / (30 / 200))


def test_observed_rate_uses_unfiltered_curve(calls_df):
    counts = C.call_counts(calls_df)
    advice = {r["calls"]: r for r in C.call_advice(counts, C.supported(counts), 0.0, -0.1, probes=[2, 6, 10]).collect()}
    assert advice[6]["observed_rate"] == 1.0
    assert advice[10]["observed_rate"] == 0.0
    assert advice[2]["advice"] == "optimal"
    assert advice[10]["advice"] == "stop"


def test_polynomial_trend_matches_numpy(spark):
    xs = np.arange(1, 12)
    rates = [0.3, 0.25, 0.27, 0.2, 0.22, 0.15, 0.1, 0.12, 0.05, 0.04, 0.02]
    rows = []
    for x, r in zip(xs, rates):
        yes = int(round(r * 100))
        rows += [(int(x), 1)] * yes + [(int(x), 0)] * (100 - yes)
    df = spark.createDataFrame(rows, "campaign int, label int")
    got = C.polynomial_trend(C.call_counts(df)).orderBy("calls").toPandas()
    obs = np.array([round(r * 100) / 100 for r in rates])
    coef = np.polyfit(xs, obs, 3)
    fitted = np.polyval(coef, xs)
    assert np.allclose(got["fitted_rate"], fitted, atol=1e-9)
    r2 = 1 - ((obs - fitted) ** 2).sum() / ((obs - obs.mean()) ** 2).sum()
    assert math.isclose(got["r2"][0], r2, rel_tol=1e-9)


# Ten scored rows: score and label.
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.4, 0.3, 0.2, 0.1]
LABELS = [1, 1, 0, 1, 0, 0, 1, 0, 0, 0]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(
        [("m", i, s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))], "model string, row_id long, score double, label int"
    )


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_counts_ties_half(scored):
    auc = E.roc_auc(scored, ["model"]).first()["auc"]
    assert math.isclose(auc, 5 / 6)
    assert math.isclose(auc, brute_auc(SCORES, LABELS))
    flipped = E.roc_auc(scored.withColumn("score", -F.col("score")), ["model"]).first()["auc"]
    assert math.isclose(flipped, 1 - 5 / 6)


def test_confusion_and_capacity(scored):
    c = E.confusion_matrix(scored, ["model"], threshold=0.5).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (4, 2, 1, 3)
    cap = E.capacity_cutoff(scored, ["model"], capacity=0.2).first()
    assert cap["cutoff"] == pytest.approx(0.8)
    assert cap["called"] == 3 and cap["called_positives"] == 2
    assert cap["precision"] == pytest.approx(2 / 3) and cap["recall"] == pytest.approx(0.5)


def test_decile_bins_follow_quantile_edges(scored, spark):
    lift = E.decile_lift(scored, ["model"]).toPandas()
    expected = {9: 1, 7: 2, 6: 1, 5: 1, 3: 2, 2: 1, 1: 1, 0: 1}
    assert dict(zip(lift["decile"], lift["rows"])) == expected
    dup = spark.createDataFrame(
        [("m", i, s, i % 2) for i, s in enumerate([0.1] * 5 + [0.2, 0.3, 0.4, 0.5, 0.9])], "model string, row_id long, score double, label int"
    )
    bins = E.decile_lift(dup, ["model"]).toPandas()
    assert dict(zip(bins["decile"], bins["rows"])) == {0: 5, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


def test_roc_curve_is_monotone_and_ends_at_one(scored):
    pts = E.roc_curve(scored, ["model"]).orderBy(F.col("threshold").desc()).toPandas()
    assert pts["threshold"].iloc[0] == float("inf")
    assert (np.diff(pts["fpr"]) >= 0).all() and (np.diff(pts["tpr"]) >= 0).all()
    assert (pts["fpr"].iloc[-1], pts["tpr"].iloc[-1]) == (1.0, 1.0)


def test_call_list_ranks_consecutively_under_repartitioning(scored):
    a = E.call_list(scored, ["model"], "row_id").toPandas().sort_values("call_rank")
    b = E.call_list(scored.repartition(5), ["model"], "row_id").toPandas().sort_values("call_rank")
    assert list(a["call_rank"]) == list(range(1, 11))
    assert list(a["row_id"]) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9]
    assert list(a["row_id"]) == list(b["row_id"])


def test_threshold_sweep_tp_never_rises(scored):
    sweep = E.threshold_sweep(scored, ["model"], [0.2, 0.3, 0.5]).orderBy("threshold").toPandas()
    assert list(sweep["tp"]) == sorted(sweep["tp"], reverse=True)
