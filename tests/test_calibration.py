"""Calibrated scores against the min-max formula of isotonic regression."""

import numpy as np
import pytest

from callwise.operators.calibration import calibrate


@pytest.mark.parametrize("slices", [1, 7])
def test_calibration_equals_the_min_max_formula(spark, slices):
    rng = np.random.default_rng(2)
    score = rng.integers(0, 60, 900) / 60
    label = (rng.random(900) < score**2).astype(int)
    model = rng.choice(["a", "b"], 900)
    rows = [(str(m), float(s), int(y)) for m, s, y in zip(model, score, label)]
    odd = [("a", None, 1), ("a", float("nan"), 1), ("b", float("inf"), 0), ("one", 0.5, 1)]
    table = spark.createDataFrame(rows + odd, "model string, score double, label int")
    found = calibrate(table, slices).toPandas().sort_values(["model", "score"])
    assert len(found) == len({r[:2] for r in rows}) + 1
    for name, part in found.groupby("model"):
        n, yes, got = (part[c].to_numpy() for c in ("scored_rows", "positives", "calibrated"))
        at = range(len(part))
        rate = {(a, b): yes[a : b + 1].sum() / n[a : b + 1].sum() for a in at for b in at if a <= b}
        want = [max(min(rate[a, b] for b in at if b >= i) for a in at if a <= i) for i in at]
        assert np.allclose(got, want, atol=1e-12), name
    assert calibrate(table.limit(0)).count() == 0
