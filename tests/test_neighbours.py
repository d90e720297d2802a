"""The block index for nearest neighbours against a comparison with every row, on small made-up tables."""

import numpy as np
import pytest

from callwise.operators import features


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(4)

    def rows(n: int, first: int, levels: str) -> list:
        return [(first + i, int(rng.random() < 0.4), str(rng.choice(list(levels))), str(rng.choice(list("xyz"))), float(rng.integers(0, 40)), float(rng.normal())) for i in range(n)]

    schema = "contact_id long, label int, one string, two string, a double, b double"
    train = rows(1500, 0, "pqr")
    train += [(5000 + i, i % 2, "p", "x", 3.0, 0.5) for i in range(60)]
    test = rows(150, 9000, "pqrs") + [(9900 + i, 0, "p", "x", 3.0, 0.5) for i in range(3)]
    train, test = (spark.createDataFrame(t, schema) for t in (train, test))
    slots = features.feature_slots(features.category_levels(train, ["one", "two"]), ["one", "two"], ["a", "b"]).orderBy("slot").collect()
    deviations = {"a": 11.0, "b": 1.5}
    encoded = [features.sparse_vectors(t, slots, deviations, ["contact_id", "label"]) for t in (train, test)]
    return encoded, [0, 0, 0, 1, 1, 1, -1, -1]


def test_vectors_leave_out_zeros_and_unseen_levels(spark, tables):
    _, test = tables[0]
    rows = test.collect()
    assert all(0.0 not in r["values"] and r["slots"] == sorted(r["slots"]) for r in rows)
    assert {sum(s < 6 for s in r["slots"]) for r in rows} == {1, 2}
