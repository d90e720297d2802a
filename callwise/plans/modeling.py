"""Modelling jobs: the model frame, splits, encodings and the fitted classifiers."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from callwise.functions.columns import strip_spaces, utc_start
from callwise.functions.scalars import attach_row
from callwise.operators import evaluation as E
from callwise.operators import features as FE
from callwise.operators import models as M
from callwise.operators import splits as S
from callwise.operators.boosting import BoostedTrees, fit_boosting
from callwise.operators.neighbours import indexed_knn_scores
from callwise.operators.trees import forest_gains, tree_scores
from callwise.plans.inputs import copy_setting, curated, model_frame
from callwise.presets import CATEGORICAL_INPUTS, MODEL_INPUTS, NUMERIC_INPUTS, TOP7
from callwise.session import scratch_path
from callwise.sources.tables import read_table

SEED = 42
FOLDS = 5
ALL19 = M.FeatureSpec(list(CATEGORICAL_INPUTS), list(NUMERIC_INPUTS), scale_numeric=False)
ALL19_SCALED = M.FeatureSpec(list(CATEGORICAL_INPUTS), list(NUMERIC_INPUTS), scale_numeric=True)
TOP7_SCALED = M.FeatureSpec([], list(TOP7), scale_numeric=True)
TOP7_RAW = M.FeatureSpec([], list(TOP7), scale_numeric=False)


def prepare_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated contacts as contact_id, 0/1 label and the 19 model inputs (no duration)."""
    return model_frame(spark, data_dir)


PREPARE_MODEL_FRAME_SQL = """
WITH c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contact_log
    ) WHERE rn = 1
)
SELECT contact_id, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label, age, job, marital, education, credit_default,
       housing, loan, contact, month, day_of_week, campaign, pdays, previous, poutcome, emp_var_rate,
       cons_price_idx, cons_conf_idx, euribor3m, nr_employed
FROM c
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdout of exactly a fifth of the curated contacts."""
    return S.random_split(model_frame(spark, data_dir).select("contact_id"), test_size=0.2, seed=SEED)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdout of a fifth of the contacts keeping the class proportions."""
    return S.stratified_split(model_frame(spark, data_dir).select("contact_id", "label"), test_size=0.2, seed=SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded class-balanced folds."""
    return S.stratified_folds(model_frame(spark, data_dir).select("contact_id", "label"), k=5, seed=SEED)


def permute_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age column shuffled across contacts by a seeded permutation (seed 7)."""
    df = model_frame(spark, data_dir).select("contact_id", F.col("age").alias("original"))
    return S.permute_columns(df, "contact_id", F.col("original"), seed=7).select(
        "contact_id", "original", F.col("permuted").cast("int")
    )


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model frame with the seeded stratified ``split`` column (a stored copy when the session names one)."""
    path = spark.conf.get(copy_setting("split", data_dir), None)
    if path:
        return spark.read.parquet(path)
    # The split reads the contacts several times; stored, they are curated once.
    contacts, path = model_frame(spark, data_dir), scratch_path(spark, "contacts")
    contacts.write.parquet(path)
    return S.stratified_split(spark.read.schema(contacts.schema).parquet(path), test_size=0.2, seed=SEED)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot rows of prospect lines against the training levels (unseen values: no row)."""
    slots = FE.feature_slots(FE.category_levels(model_frame(spark, data_dir), CATEGORICAL_INPUTS), CATEGORICAL_INPUTS, [])
    lines = read_table(spark, data_dir, "prospect_rows").dropDuplicates(["batch_id", "line_no"])
    cells = FE.stack_columns(lines, CATEGORICAL_INPUTS, keep=["batch_id", "line_no"]).select(
        "batch_id", "line_no", "column_name", strip_spaces(F.col("value")).alias("level")
    )
    return cells.join(slots.select(F.col("source_column").alias("column_name"), "level", "slot"), ["column_name", "level"]).select(
        "batch_id", "line_no", "column_name", "level", "slot"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the seven top numeric inputs over all curated contacts."""
    return FE.standardize(model_frame(spark, data_dir), TOP7, keep=["contact_id"])


STANDARDIZE_SQL = """
WITH c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contact_log
    ) WHERE rn = 1
),
s AS (SELECT """ + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) > 0 THEN stddev_pop({c}) ELSE 1 END AS s_{c}" for c in TOP7
) + """ FROM c)
SELECT contact_id, """ + ", ".join(f"({c} - m_{c}) / s_{c} AS z_{c}" for c in TOP7) + """
FROM c, s
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (2 * class rows)."""
    return FE.class_weights(model_frame(spark, data_dir))


CLASS_WEIGHTS_SQL = """
WITH c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contact_log
    ) WHERE rn = 1
),
l AS (SELECT CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM c)
SELECT label::INT AS label, count(*)::BIGINT AS rows, (SELECT count(*) FROM l) / (2.0 * count(*)) AS weight
FROM l GROUP BY label
"""


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every slot of the encoded 19-input vector with its source column and level."""
    levels = FE.category_levels(model_frame(spark, data_dir), CATEGORICAL_INPUTS)
    return FE.feature_slots(levels, CATEGORICAL_INPUTS, NUMERIC_INPUTS)


FEATURE_SLOT_NAMES_SQL = """
WITH c AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn FROM contact_log
    ) WHERE rn = 1
),
lv AS (
""" + "\nUNION ".join(
    f"SELECT DISTINCT '{c}' AS source_column, {i} AS o, {c} AS level FROM c WHERE {c} IS NOT NULL"
    for i, c in enumerate(CATEGORICAL_INPUTS)
) + """
),
nums AS (SELECT * FROM (VALUES """ + ", ".join(
    f"('{c}', {len(CATEGORICAL_INPUTS) + i}, NULL)" for i, c in enumerate(NUMERIC_INPUTS)
) + """) t(source_column, o, level)),
allslots AS (SELECT * FROM lv UNION ALL SELECT * FROM nums)
SELECT (row_number() OVER (ORDER BY o, level COLLATE C NULLS FIRST) - 1)::INT AS slot,
       CASE WHEN level IS NULL THEN source_column ELSE source_column || '_' || level END AS name,
       source_column, level
FROM allslots
"""


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the standardised numeric inputs."""
    return FE.pca_projection(model_frame(spark, data_dir), NUMERIC_INPUTS, "contact_id", k=2)


def _complete(df: DataFrame, cols) -> DataFrame:
    """Rows without a null or non-finite value in ``cols``."""
    kinds = dict(df.dtypes)
    finite = [F.abs(c) < float("inf") for c in cols if kinds[c] in ("double", "float")]
    return df.where(reduce(and_, finite, FE.all_present(cols)))


def fit_response_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic on all 19 inputs (raw numerics), with its holdout AUC."""
    frame = split_frame(spark, data_dir).cache()
    vocab = model_frame(spark, data_dir)
    train = _complete(frame.where(F.col("split") == "train"), MODEL_INPUTS)
    test = _complete(frame.where(F.col("split") == "test"), MODEL_INPUTS)
    model = M.fit_logistic(train, ALL19, class_weight="balanced", vocabulary=vocab)
    auc = _auc(model.score(test, "score"))
    terms = spark.createDataFrame(model.terms(), "term string, coefficient double")
    return attach_row(terms, auc, how="left")


def _auc(scored: DataFrame, score: str = "score") -> DataFrame:
    return E.roc_auc(scored.withColumn("_g", F.lit(0)), ["_g"], "label", score).select(F.col("auc").alias("test_auc"))


def _top7_split(spark: SparkSession, data_dir: str):
    frame = _complete(split_frame(spark, data_dir), TOP7).cache()
    return frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test")


def decision_tree_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-6 Gini tree (50 rows per leaf) on the raw top seven inputs; held-out leaf shares."""
    train, test = _top7_split(spark, data_dir)
    model = M.fit_decision_tree(train, TOP7_RAW, max_depth=6, min_leaf=50)
    return _prob_prediction(model.score(test, "prob"))


def _prob_prediction(scored: DataFrame) -> DataFrame:
    return scored.select("contact_id", "prob", (F.col("prob") > 0.5).cast("int").alias("prediction"))


def gaussian_nb_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on the raw top seven inputs; held-out posteriors."""
    train, test = _top7_split(spark, data_dir)
    return _prob_prediction(M.gaussian_nb_scores(train, test, TOP7))


def _all19_split(spark: SparkSession, data_dir: str):
    frame = _complete(split_frame(spark, data_dir), MODEL_INPUTS)
    return frame.where(F.col("split") == "train"), frame.where(F.col("split") == "test")


def decision_tree_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced tree on all 19 inputs, grown until only 20 rows a leaf or purity stop it; held-out leaf shares."""
    matrix, slots = feature_matrix(spark, data_dir)
    parts = [matrix.where(F.col("split") == part) for part in ("train", "test")]
    return _prob_prediction(tree_scores(*parts, slots.count(), least=20))


def feature_matrix(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored sparse matrix of all complete contacts, and its stored slots with each number's deviation.

    Levels and deviations come from the training rows alone."""
    path = scratch_path(spark, "feature_matrix")
    _complete(split_frame(spark, data_dir), MODEL_INPUTS).write.parquet(f"{path}/inputs")
    frame = spark.read.parquet(f"{path}/inputs")
    train = frame.where(F.col("split") == "train")
    slots = FE.feature_slots(FE.category_levels(train, CATEGORICAL_INPUTS), CATEGORICAL_INPUTS, NUMERIC_INPUTS).orderBy("slot").collect()
    deviations = {c: s for c, (_, s) in FE.scaling_stats(train, NUMERIC_INPUTS).items()}
    named = [(*s, deviations.get(s["source_column"])) for s in slots]
    spark.createDataFrame(named, "slot int, name string, source_column string, level string, deviation double").coalesce(1).write.parquet(f"{path}/slots")
    FE.sparse_vectors(frame, slots, deviations, ["contact_id", "label", "split"]).write.parquet(f"{path}/rows")
    return spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/slots")


def indicator_columns(slots: list[Row]) -> list[int]:
    """The number of the source column of each indicator slot, -1 for numbers."""
    return [-1 if s["level"] is None else CATEGORICAL_INPUTS.index(s["source_column"]) for s in slots]


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete contact as a sparse vector: category levels as indicators, numbers scaled but not centred."""
    return feature_matrix(spark, data_dir)[0]


def knn_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-nearest-neighbour scores for held-out contacts on all 19 inputs, encoded and scaled without centring."""
    matrix, slots = feature_matrix(spark, data_dir)
    columns = indicator_columns(slots.orderBy("slot").collect())
    parts = [matrix.where(F.col("split") == part) for part in ("train", "test")]
    return _prob_prediction(indexed_knn_scores(*parts, columns, k=10))


def gaussian_nb_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes on an indicator per level of the categorical inputs and the raw numeric ones."""
    train, test = _all19_split(spark, data_dir)
    levels = FE.category_levels(train, CATEGORICAL_INPUTS).select("column_name", "value").orderBy("column_name", "value").collect()
    indicators = [(F.col(c) == v).cast("double").alias(f"_is_{i}") for i, (c, v) in enumerate(levels)]
    names = [f"_is_{i}" for i in range(len(levels))] + list(NUMERIC_INPUTS)
    return _prob_prediction(M.gaussian_nb_scores(train.select("*", *indicators), test.select("*", *indicators), names))


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response model refitted before every quarter on all earlier contacts and tested on that quarter."""
    quarter = curated(spark, data_dir).select("contact_id", utc_start(F.col("contact_ts"), "quarter").alias("quarter"))
    frame = _complete(model_frame(spark, data_dir), MODEL_INPUTS).join(quarter, "contact_id").where("quarter IS NOT NULL")
    path = scratch_path(spark, "contacts_by_quarter")
    frame.withColumn("quarter", F.unix_seconds("quarter")).write.partitionBy("quarter").parquet(path)
    frame = spark.read.schema(frame.drop("quarter").schema.add("quarter", "long")).parquet(path)
    counts = frame.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("yes")).orderBy("quarter").collect()
    rows, scored, n, yes = [], None, 0, 0
    for q in counts:
        if n:
            rows.append((q["quarter"], n, q["n"], q["yes"] / q["n"]))
        if 0 < yes < n:
            model = M.fit_logistic(frame.where(F.col("quarter") < q["quarter"]), ALL19, class_weight="balanced")
            part = model.score(frame.where(F.col("quarter") == q["quarter"]), "score").select("quarter", "label", "score")
            scored = part if scored is None else scored.unionByName(part)
        n, yes = n + q["n"], yes + q["yes"]
    out = spark.createDataFrame(rows, "quarter long, train_rows long, test_rows long, base_rate double")
    if scored is None:
        out = out.withColumn("auc", F.lit(None).cast("double"))
    else:
        out = out.join(E.roc_auc(scored, ["quarter"]).select("quarter", "auc"), "quarter", "left")
    return out.withColumn("quarter", F.timestamp_seconds("quarter"))


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each encoded slot from a random forest of 200 fully grown trees."""
    frame = model_frame(spark, data_dir)
    slots = FE.feature_slots(FE.category_levels(frame, CATEGORICAL_INPUTS), CATEGORICAL_INPUTS, NUMERIC_INPUTS).orderBy("slot").collect()
    path = scratch_path(spark, "forest-rows")
    rows = FE.sparse_vectors(_complete(frame, MODEL_INPUTS), slots, dict.fromkeys(NUMERIC_INPUTS, 1.0), ["contact_id", "label"])
    rows.write.parquet(path)
    gains = {r["slot"]: r["importance"] for r in forest_gains(spark.read.schema(rows.schema).parquet(path), len(slots)).collect()}
    return _ranked_importances(spark, [(s["name"], gains.get(s["slot"], 0.0)) for s in slots])


def _ranked_importances(spark: SparkSession, pairs) -> DataFrame:
    from pyspark.sql import Window

    df = spark.createDataFrame([(n, float(v)) for n, v in pairs], "name string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("name").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def boosting_model(spark: SparkSession, data_dir: str) -> tuple[BoostedTrees, list[tuple[str, float]], DataFrame]:
    """Log-loss boosting (100 trees of depth 3, rate 0.1) on the train part, each slot's importance, and the test rows."""
    matrix, slots = feature_matrix(spark, data_dir)
    slots = slots.orderBy("slot").collect()
    names = {r["slot"]: r["name"] for r in slots}
    model = fit_boosting(matrix.where(F.col("split") == "train"), len(names), columns=indicator_columns(slots))
    total = model.gains.sum() or 1.0
    gains = {names[i]: float(g) / total for i, g in enumerate(model.gains)}
    every = [r["name"] for r in feature_slot_names(spark, data_dir).collect()]
    return model, [(name, gains.get(name, 0.0)) for name in every], matrix.where(F.col("split") == "test")


def boosting_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each encoded slot from gradient boosting, with its holdout AUC."""
    model, importances, test = boosting_model(spark, data_dir)
    return attach_row(_ranked_importances(spark, importances), _auc(model.score(test, ["label"], "score")), how="left")


def cross_val_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of the balanced all-19 logistic for every complete training row, and pooled AUC.

    The five models are fitted in the same passes; each gives the rows of its own fold the weight 0.
    """
    frame = split_frame(spark, data_dir)
    train = _complete(frame.where(F.col("split") == "train"), MODEL_INPUTS).drop("split")
    path = scratch_path(spark, "contacts-by-fold")
    S.stratified_folds(train, k=FOLDS, seed=SEED).write.parquet(path)
    folded = spark.read.parquet(path)
    counts = {(r["fold"], r["label"]): r["count"] for r in folded.groupBy("fold", "label").count().collect()}
    weights = []
    for fold in range(FOLDS):
        others = {c: sum(n for (f, label), n in counts.items() if f != fold and label == c) for c in (0, 1)}
        balanced = {c: sum(others.values()) / (2.0 * n) for c, n in others.items() if n}
        weights.append(F.when(F.col("fold") != fold, M.weight_column(balanced)).otherwise(0.0))
    models = M.fit_logistic_variants(folded, ALL19, weights)
    oof = models.score(folded, "_probs").withColumn("oof_prob", F.element_at("_probs", F.col("fold") + 1))
    pooled = _auc(oof, "oof_prob").select(F.col("test_auc").alias("pooled_auc"))
    return attach_row(oof, pooled, how="left").select("contact_id", "fold", "oof_prob", "pooled_auc")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC, precision and recall of logistic, nearest-neighbour, tree and naive Bayes on the top seven."""
    from callwise.operators.knn import knn_scores

    train, test = _top7_split(spark, data_dir)
    scored = [
        ("logistic", M.fit_logistic(train, TOP7_SCALED).score(test, "prob")),
        ("knn", knn_scores(train, test, TOP7, k=10)),
        ("tree", M.fit_decision_tree(train, TOP7_RAW, max_depth=6, min_leaf=50).score(test, "prob")),
        ("naive_bayes", M.gaussian_nb_scores(train, test, TOP7)),
    ]
    union = None
    for name, df in scored:
        part = df.select(F.lit(name).alias("model"), "contact_id", "prob").join(test.select("contact_id", "label"), "contact_id")
        union = part if union is None else union.unionByName(part)
    union = union.cache()
    auc = E.roc_auc(union, ["model"], "label", "prob").select("model", "auc")
    metrics = E.binary_metrics(union, ["model"], "label", "prob", 0.5).select(
        "model", F.col("n").alias("test_rows"), "precision", "recall"
    )
    return metrics.join(auc, "model").select("model", "test_rows", "auc", "precision", "recall")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-nearest-neighbour scores for held-out contacts on the standardised top seven inputs."""
    from callwise.operators.knn import knn_scores

    train, test = _top7_split(spark, data_dir)
    return _prob_prediction(knn_scores(train, test, TOP7, k=10))


def class_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-7 logistic refitted with positive weights 1..5; the best recall (then precision) is flagged."""
    train, test = _top7_split(spark, data_dir)
    positive = (1, 2, 3, 4, 5)
    models = M.fit_logistic_variants(train, TOP7_SCALED, [M.weight_column({0: 1.0, 1: float(w)}) for w in positive])
    scored = models.score(test, "_probs").select("label", F.posexplode("_probs").alias("_i", "score"))
    scored = scored.withColumn("weight", F.col("_i") + positive[0])
    auc = E.roc_auc(scored, ["weight"], "label", "score").select("weight", "auc")
    rows = auc.join(E.binary_metrics(scored, ["weight"], "label", "score", 0.5), "weight")
    from pyspark.sql import Window

    w_best = Window.orderBy(F.col("recall").desc(), F.col("precision").desc(), F.col("weight").asc())
    return rows.withColumn("is_best", F.row_number().over(w_best) == 1).select(
        F.col("weight").cast("int"), "auc", "accuracy", "precision", "recall", "f1", "is_best"
    )
