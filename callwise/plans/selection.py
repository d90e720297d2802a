"""Feature selection jobs: information, elimination, importances and feature-set sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwise.functions.scalars import attach_row
from callwise.operators import evaluation as E
from callwise.operators import models as M
from callwise.operators import profile as P
from callwise.operators import selection as X
from callwise.plans import modeling as MD
from callwise.plans.inputs import labelled, model_frame
from callwise.presets import CATEGORICAL_INPUTS, MANUAL5, MODEL_INPUTS, TOP7

SEED = 42


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value indicator of the 19 inputs ranked by mutual information with the outcome."""
    text = X.as_text(model_frame(spark, data_dir), MODEL_INPUTS)
    return X.mutual_information(text, MODEL_INPUTS)


def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five indicators left by recursive elimination with an unweighted logistic model."""
    kept, _ = X.recursive_elimination(model_frame(spark, data_dir), MODEL_INPUTS, n_select=5, step=0.1)
    return spark.createDataFrame(kept, "name string, coefficient double")


def elimination_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The round in which recursive elimination dropped each indicator; those kept to the end rank first."""
    kept, rounds = X.recursive_elimination(model_frame(spark, data_dir), MODEL_INPUTS, n_select=5, step=0.1)
    rows = [(name, None, 1) for name, _ in kept]
    rows += [(name, i + 1, len(rounds) - i + 1) for i, names in enumerate(rounds) for name in names]
    return spark.createDataFrame(rows, "name string, dropped_in_round int, ranking int")


def _holdout(spark: SparkSession, data_dir: str):
    frame = MD._complete(MD.split_frame(spark, data_dir), MODEL_INPUTS).cache()
    return frame.where(F.col("split") == "train").drop("split"), frame.where(F.col("split") == "test").drop("split")


def _spec(columns, scale=True) -> M.FeatureSpec:
    return M.FeatureSpec.of(columns, CATEGORICAL_INPUTS, scale_numeric=scale)


def importance_model(spark: SparkSession, data_dir: str):
    """Balanced L2 logistic on all 19 inputs (numerics standardised on train), with its test rows."""
    train, test = _holdout(spark, data_dir)
    return M.fit_logistic(train, _spec(MODEL_INPUTS), class_weight="balanced"), train, test


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and std of the holdout accuracy drop when each input is shuffled (5 repeats)."""
    model, _, test = importance_model(spark, data_dir)
    return X.permutation_drops(model, test, MODEL_INPUTS, "accuracy", repeats=5, seed=SEED)


def permutation_importance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean holdout AUC drop when each input is shuffled (5 repeats), ranked."""
    model, _, test = importance_model(spark, data_dir)
    return X.permutation_drops(model, test, MODEL_INPUTS, "auc", repeats=5, seed=SEED).select(
        "column_name", "mean_drop", "rank"
    )


def top_feature_segment_lift(spark: SparkSession, data_dir: str, importance_table: DataFrame | None = None) -> DataFrame:
    """Segment lift for the values of the six inputs with the highest positive permutation importance."""
    importance = importance_table if importance_table is not None else permutation_importance(spark, data_dir)
    top = [r["feature"] for r in X.rollup_importance(importance, 6).collect()]
    if not top:
        return spark.createDataFrame([], "feature string, value string, row_count bigint, conversion double, lift double")
    return P.segment_lift(labelled(spark, data_dir), top, min_count=80)


def _test_auc(model, test) -> DataFrame:
    return E.roc_auc(model.score(test, "_p").withColumn("_g", F.lit(0)), ["_g"], "label", "_p").select(
        F.col("auc").alias("test_auc")
    )


def select_source_columns(spark: SparkSession, data_dir: str, importance_table: DataFrame | None = None) -> DataFrame:
    """Top 60 boosting slots mapped to source columns, poutcome appended, first 10 kept, logistic refit."""
    if importance_table is not None:
        ranked = [(r["name"], r["importance"]) for r in importance_table.orderBy("rank").limit(60).collect()]
    else:
        _, importances, _ = MD.boosting_model(spark, data_dir)
        ranked = sorted(importances, key=lambda t: (-t[1], t[0]))[:60]
    slots = {r["name"]: r["source_column"] for r in MD.feature_slot_names(spark, data_dir).collect()}
    columns: list[str] = []
    for name, _ in ranked:
        src = slots.get(name, name)
        if src not in columns:
            columns.append(src)
    if "poutcome" not in columns:
        columns.append("poutcome")
    columns = columns[:10]
    train, test = _holdout(spark, data_dir)
    refit = M.fit_logistic(train, _spec(columns))
    rows = spark.createDataFrame([(i + 1, c) for i, c in enumerate(columns)], "position int, column_name string")
    return attach_row(rows, _test_auc(refit, test), how="left")


def _subset_aucs(train: DataFrame, test: DataFrame, subsets: list[list[str]], weight: F.Column) -> DataFrame:
    """(_i, test_auc): the holdout AUC of a logistic on each subset of the inputs, all fitted in the same passes."""
    every = [c for c in MODEL_INPUTS if any(c in cols for cols in subsets)]
    models = M.fit_logistic_variants(train, _spec(every), [weight] * len(subsets), subsets)
    scored = models.score(test, "_probs").select("label", F.posexplode("_probs").alias("_i", "score"))
    return E.roc_auc(scored, ["_i"], "label", "score").select("_i", F.col("auc").alias("test_auc"))


TOP_K = [5, 8, 12, 15, 19]


def top_k_sweep(spark: SparkSession, data_dir: str, ranking_table: DataFrame | None = None) -> DataFrame:
    """Holdout AUC of balanced logistic fits on the top k inputs of the AUC permutation ranking."""
    ranked = ranking_table if ranking_table is not None else permutation_importance_auc(spark, data_dir)
    ranking = [r["column_name"] for r in ranked.orderBy("rank").collect()]
    train, test = _holdout(spark, data_dir)
    ks = sorted({min(k, len(ranking)) for k in TOP_K})
    balanced = M.weight_column(M.balanced_weight_map(train))
    aucs = _subset_aucs(train, test, [ranking[:k] for k in ks], balanced)
    used = [(i, k, ranking[:k]) for i, k in enumerate(ks)]
    return spark.createDataFrame(used, "_i int, k int, columns_used array<string>").join(aucs, "_i", "left").drop("_i")


def best_k_model(spark: SparkSession, data_dir: str, sweep_table: DataFrame | None = None):
    """The logistic model on the k inputs with the sweep's best holdout AUC, those inputs, and the test rows."""
    sweep = (sweep_table if sweep_table is not None else top_k_sweep(spark, data_dir)).collect()
    best = sorted(sweep, key=lambda r: (-(r["test_auc"] if r["test_auc"] is not None else -1), r["k"]))[0]
    cols = list(best["columns_used"])
    train, test = _holdout(spark, data_dir)
    model = M.fit_logistic(train, _spec(cols), class_weight="balanced")
    return model, cols, test


def refit_best_k(spark: SparkSession, data_dir: str, sweep_table: DataFrame | None = None) -> DataFrame:
    """Refit at the best k of the sweep: holdout AUC, confusion counts and metrics at 0.5."""
    model, cols, test = best_k_model(spark, data_dir, sweep_table)
    scored = model.score(test, "_p").withColumn("_g", F.lit(0))
    auc = E.roc_auc(scored, ["_g"], "label", "_p").select("_g", F.col("auc").alias("test_auc"))
    cells = E.metrics_from_cells(E.confusion_matrix(scored, ["_g"], "label", "_p", 0.5))
    return cells.join(auc, "_g").select(
        F.lit(len(cols)).alias("k"), "test_auc", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1"
    )


FEATURE_SETS = {"top7": TOP7, "all19": MODEL_INPUTS, "manual5": MANUAL5}


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of an unweighted logistic on the top seven, all nineteen and a manual five."""
    train, test = _holdout(spark, data_dir)
    aucs = _subset_aucs(train, test, list(FEATURE_SETS.values()), F.lit(1.0))
    sets = [(i, name, len(cols)) for i, (name, cols) in enumerate(FEATURE_SETS.items())]
    return spark.createDataFrame(sets, "_i int, set_name string, n_features int").join(aucs, "_i", "left").drop("_i")


def rank_rows(df: DataFrame, order) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
