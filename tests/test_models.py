"""Fits checked against their defining equations, brute force, or invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from callwise.operators import newton
from callwise.operators import features as FE
from callwise.operators import models as M
from callwise.operators import splits as S
from callwise.plans import modeling
from callwise.sources.contacts import CONTACT_LOG_SCHEMA
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    """Rows with a planted signal in x1 and cat, noise in x2."""
    rng = np.random.default_rng(7)
    n = 600
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n) * 50 + 5000
    cat = rng.choice(["a", "b", "c"], size=n)
    z = -1.0 + 1.5 * x1 + np.where(cat == "a", 1.0, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    pdf = pd.DataFrame({"contact_id": np.arange(n), "x1": x1, "x2": x2, "cat": cat, "label": y})
    return spark.createDataFrame(pdf), pdf


def design(pdf, levels, scale):
    cols = [(pdf["cat"] == lv).astype(float) for lv in levels]
    nums = [pdf["x1"], pdf["x2"]]
    if scale:
        nums = [(c - c.mean()) / c.std(ddof=0) for c in nums]
    return np.column_stack(cols + nums)


@pytest.mark.parametrize("weighting", [None, "balanced", {0: 1.0, 1: 3.0}])
@pytest.mark.parametrize("scale", [False, True])
def test_logistic_penalised_gradient_is_zero(planted, weighting, scale):
    df, pdf = planted
    spec = M.FeatureSpec(["cat"], ["x1", "x2"], scale_numeric=scale)
    model = M.fit_logistic(df, spec, class_weight=weighting, C=1.0)
    x = design(pdf, ["a", "b", "c"], scale)
    y = pdf["label"].to_numpy()
    if weighting == "balanced":
        n1 = y.sum()
        w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    elif isinstance(weighting, dict):
        w = np.where(y == 1, weighting[1], weighting[0])
    else:
        w = np.ones(len(y))
    p = 1 / (1 + np.exp(-(model.intercept + x @ model.coef)))
    grad_b0 = np.sum(w * (p - y))
    grad = x.T @ (w * (p - y)) + model.coef
    assert abs(grad_b0) < 1e-6 and np.max(np.abs(grad)) < 1e-5
    names = [t for t, _ in model.terms()]
    assert names == ["intercept", "cat_a", "cat_b", "cat_c", "x1", "x2"]
    scored = model.score(df, "p").toPandas().sort_values("contact_id")
    assert np.allclose(scored["p"].to_numpy(), p, atol=1e-9)


def test_grouped_fit_equals_row_fit(spark):
    rows = [(i, c, int((i * 7 + c) % 5 == 0)) for i in range(400) for c in [1 + i % 6]]
    df = spark.createDataFrame(rows, "contact_id long, campaign int, label int")
    spec = M.FeatureSpec([], ["campaign"], scale_numeric=False)
    a = M.fit_logistic(df, spec, class_weight="balanced")
    b = M.fit_logistic_grouped(df, spec, class_weight="balanced")
    assert math.isclose(a.intercept, b.intercept, rel_tol=1e-7, abs_tol=1e-9)
    assert np.allclose(a.coef, b.coef, rtol=1e-7, atol=1e-9)


def test_unseen_level_encodes_as_zeros(spark, planted):
    df, _ = planted
    model = M.fit_logistic(df, M.FeatureSpec(["cat"], [], scale_numeric=False))
    probe = spark.createDataFrame([("zzz",), (None,)], "cat string")
    probs = [r["p"] for r in model.score(probe, "p").collect()]
    base = 1 / (1 + math.exp(-model.intercept))
    assert all(math.isclose(p, base) for p in probs)


def test_gaussian_nb_matches_formula(spark, planted):
    df, pdf = planted
    train, test = pdf.iloc[:400], pdf.iloc[400:]
    got = M.gaussian_nb_scores(spark.createDataFrame(train), spark.createDataFrame(test), ["x1", "x2"]).toPandas()
    got = got.sort_values("contact_id")
    eps = 1e-9 * max(train["x1"].var(ddof=0), train["x2"].var(ddof=0))
    logs = []
    for cls in (0, 1):
        part = train[train["label"] == cls]
        lj = np.log(len(part) / len(train))
        for c in ("x1", "x2"):
            v = part[c].var(ddof=0) + eps
            lj = lj - 0.5 * np.log(2 * np.pi * v) - (test[c] - part[c].mean()) ** 2 / (2 * v)
        logs.append(lj)
    expect = 1 / (1 + np.exp(logs[0] - logs[1]))
    assert np.allclose(got["prob"].to_numpy(), expect.to_numpy(), atol=1e-12)


def test_splits_have_exact_sizes_and_ignore_partitioning(spark):
    rows = [(i, 1 if i % 9 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "contact_id long, label int")
    a = S.random_split(df, test_size=0.2, seed=42).toPandas()
    b = S.random_split(df.repartition(7), test_size=0.2, seed=42).toPandas()
    c = S.random_split(df, test_size=0.2, seed=43).toPandas()
    assert (a["split"] == "test").sum() == 200
    assert set(a[a.split == "test"].contact_id) == set(b[b.split == "test"].contact_id)
    assert set(a[a.split == "test"].contact_id) != set(c[c.split == "test"].contact_id)
    st = S.stratified_split(df, test_size=0.2, seed=42).toPandas()
    test = st[st.split == "test"]
    assert len(test) == 200
    n1 = (df.toPandas().label == 1).sum()
    assert (test.label == 1).sum() in (math.floor(0.2 * n1), math.ceil(0.2 * n1))
    folds = S.stratified_folds(df, k=5, seed=42).toPandas()
    sizes = folds.groupby(["label", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()


def test_permutation_keeps_the_multiset(spark):
    rows = [(i, None if i % 13 == 0 else i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "contact_id long, v int")
    out = S.permute_columns(df, "contact_id", F.col("v"), seed=7).toPandas()
    assert sorted(out["v"].fillna(-1)) == sorted(out["permuted"].fillna(-1))
    assert (out["v"].fillna(-1) != out["permuted"].fillna(-1)).sum() > 100
    again = S.permute_columns(df.repartition(4), "contact_id", F.col("v"), seed=7).toPandas()
    assert dict(zip(out.contact_id, out.permuted.fillna(-1))) == dict(zip(again.contact_id, again.permuted.fillna(-1)))


def test_pca_matches_eigendecomposition(spark, planted):
    df, pdf = planted
    got = FE.pca_projection(df, ["x1", "x2"], "contact_id", k=2).toPandas().sort_values("contact_id")
    z = pdf[["x1", "x2"]]
    z = ((z - z.mean()) / z.std(ddof=0)).to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    order = np.argsort(vals)[::-1]
    v = vecs[:, order[0]]
    v = v if v[np.argmax(np.abs(v))] > 0 else -v
    assert np.allclose(got["pc1"].to_numpy(), z @ v, atol=1e-9)
    assert math.isclose(got["evr1"].iloc[0] + got["evr2"].iloc[0], 1.0)


def test_forest_importances_sum_to_one(spark, planted):
    df, _ = planted
    model = M.fit_random_forest(df, M.FeatureSpec(["cat"], ["x1", "x2"], scale_numeric=False), n_trees=20, max_depth=5)
    imp = dict(model.importances())
    assert math.isclose(sum(imp.values()), 1.0) and min(imp.values()) >= 0
    assert imp["x1"] > imp["x2"]


def test_response_model_converges_and_tree_ranks(spark):
    from callwise.plans import modeling

    fitted = modeling.compare_models(spark, data_dir("sf0.01")).toPandas().set_index("model")
    assert (fitted["auc"] > 0.58).all()
    assert fitted.loc["tree", "auc"] > 0.62


def test_variants_equal_separate_fits(planted):
    df, _ = planted
    spec = M.FeatureSpec(["cat"], ["x1", "x2"], scale_numeric=False)
    some = F.col("contact_id") % 3 != 0
    rare = df.withColumn("cat", F.when((F.col("contact_id") % 30) == 0, "only here").otherwise(F.col("cat")))
    variants = M.fit_logistic_variants(
        rare, spec, [F.lit(1.0), F.when(some, M.weight_column({0: 1.0, 1: 3.0})).otherwise(0.0), F.lit(1.0)], [None, None, ["x1", "cat"]]
    )
    single = [
        M.fit_logistic(rare, spec),
        M.fit_logistic(rare.where(some), spec, class_weight={0: 1.0, 1: 3.0}),
        M.fit_logistic(rare, M.FeatureSpec(["cat"], ["x1"], scale_numeric=False)),
    ]
    probs = np.stack(variants.score(rare).orderBy("contact_id").toPandas()["probs"])
    for i, model in enumerate(single):
        expected = model.score(rare).orderBy("contact_id").toPandas()["prob"]
        assert np.allclose(probs[:, i], expected, atol=1e-7), i


def test_blocks_keep_rows_and_hold_indicators_as_bits(spark):
    rows = [([float(i % 2 == j % 2) for j in range(16)] + [i / 7], i % 2, [1.0, i / 3]) for i in range(40)]
    packed = newton._blocks(spark.createDataFrame(rows, "x array<double>, y int, w array<double>").coalesce(1), "x", "y", "w", 17).collect()
    assert sum(len(b["ones"]) for b in packed) == 2 * 40
    x, y, w = (np.concatenate(parts) for parts in zip(*map(newton._unpacked, packed)))
    assert sorted(zip(x.tolist(), y.tolist(), w.tolist())) == sorted(([1.0, *a], float(b), c) for a, b, c in rows)


def test_indicator_sums_equal_those_of_the_written_out_matrix(spark):
    """Made-up rows of two source columns, some of which set no indicator; one slot is left out of the fit."""
    rng = np.random.default_rng(4)
    first, second, y = rng.integers(0, 4, 300), rng.integers(0, 6, 300), rng.integers(0, 2, 300)
    rows = [([int(a) if a < 3 else None, int(b) + 3 if b < 5 else None], int(t)) for a, b, t in zip(first, second, y)]
    packed = newton.Indicators(spark.createDataFrame(rows, "x array<int>, y int"), "x", "y", None, [0, 3], 8)
    cols, beta = np.array([0, 2, 3, 4, 5, 6, 7]), rng.normal(size=8)
    x = np.column_stack([np.ones(300), np.eye(4)[first][:, :3], np.eye(6)[second][:, :5]])[:, [0, *(cols + 1)]]
    p = 1 / (1 + np.exp(-x @ beta))
    hessian = (x * (p * (1 - p))[:, None]).T @ x
    g, h, loss = packed.partials(beta, cols)
    assert np.allclose(g, x.T @ (p - y)) and np.allclose(h, hessian) and np.isclose(loss, -np.log(np.where(y == 1, p, 1 - p)).sum())
    assert np.allclose(packed.partials(beta, cols, dense=False)[1], np.diag(hessian))
    assert np.allclose(packed.partials(beta, cols, along=beta)[1], hessian @ beta)


def test_a_split_moves_no_rows(spark):
    """Rows with keys of their own are split in place; repeated keys still give parts of the exact size."""
    rows = spark.range(5000).select(F.col("id").alias("contact_id"), (F.col("id") % 7 == 0).cast("int").alias("label"))
    split = S.stratified_split(rows, test_size=0.2, seed=42)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    ranks = S.global_rank(rows.withColumn("_h", S.seeded_hash("contact_id", 42, "stratified")), ["label"], [F.col("_h")], F.col("_h"))
    quotas = S.largest_remainder_quotas({0: 4285, 1: 715}, 0.2)
    expected = {r["contact_id"] for r in ranks.collect() if r["rank"] <= quotas[r["label"]]}
    assert {r["contact_id"] for r in split.where("split = 'test'").collect()} == expected
    same = S.stratified_split(rows.withColumn("contact_id", F.lit(1).cast("long")), test_size=0.2, seed=42)
    assert same.where("split = 'test'").count() == 1000


def test_a_linear_score_builds_no_vector_for_a_row(planted):
    df, _ = planted
    model = M.fit_logistic(df, M.FeatureSpec(["cat"], ["x1"]))
    plan = model.score(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan and "lambda" not in plan
    encoded = model.pipeline.transform(df).select("contact_id", vector_to_array("features").alias("x")).orderBy("contact_id").toPandas()
    z = model.intercept + np.stack(encoded["x"]) @ model.coef
    assert np.allclose(model.score(df).orderBy("contact_id").toPandas()["prob"], 1 / (1 + np.exp(-z)), atol=1e-12)


def test_the_split_curates_contacts_once(spark, tmp_path):
    """Made-up contacts, each stored twice: the split reads a stored copy and not the whole log again."""
    ids = spark.range(100)
    rows = ids.select(*[F.col("id").cast(f.dataType).alias(f.name) for f in CONTACT_LOG_SCHEMA if f.name != "y"], F.lit("yes").alias("y"))
    rows.union(rows).select(*CONTACT_LOG_SCHEMA.fieldNames()).write.parquet(f"{tmp_path}/contact_log.parquet")
    frame = modeling.split_frame(spark, str(tmp_path))
    assert "Window" not in frame._jdf.queryExecution().optimizedPlan().toString()
    assert frame.count() == 100 and frame.where("split = 'test'").count() == 20
