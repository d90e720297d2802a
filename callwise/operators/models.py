"""Model fitting and scoring on MLlib.

Categorical inputs are one-hot encoded with one slot per training level in code-point
order (none dropped; unseen levels and nulls encode as all zeros). Numeric inputs enter
raw or standardised by the training mean and population deviation. Logistic models
minimise the (weighted) sum of log-losses plus ||w||^2 / (2C) with an unpenalised
intercept; they are fitted by distributed Newton iterations (``newton``). Trees of
bounded depth use MLlib; ``trees`` grows unlimited ones and ``boosting`` boosted ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions.scalars import attach_row
from callwise.operators.features import scaling_stats
from callwise.operators.newton import fit_logistic_newton, fit_logistics_newton


def balanced_weight_map(df: DataFrame, label: str = "label") -> dict[int, float]:
    """n / (2 * class count) per class, from the two class counts."""
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items()}


def weight_column(weights: dict[int, float] | None, label: str = "label") -> F.Column:
    if not weights:
        return F.lit(1.0)
    expr = F.lit(1.0)
    for c, w in sorted(weights.items()):
        expr = F.when(F.col(label) == c, F.lit(float(w))).otherwise(expr)
    return expr


@dataclass
class FeatureSpec:
    """Which inputs a model uses and how numerics enter it."""

    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    scale_numeric: bool = True

    @staticmethod
    def of(columns: Sequence[str], categorical_universe: Sequence[str], scale_numeric: bool = True) -> "FeatureSpec":
        cats = [c for c in columns if c in categorical_universe]
        nums = [c for c in columns if c not in categorical_universe]
        return FeatureSpec(cats, nums, scale_numeric)


def encoding_stages(
    train: DataFrame, spec: FeatureSpec, features_col: str = "features", vocabulary: DataFrame | None = None
) -> list:
    """Encoding stages fitted to ``train``: standardisation (as SQL with the fitted constants),
    string indexing in code-point order, one-hot without dropping a level, assembly.

    ``vocabulary``, when given, is the frame whose categorical levels define the slots
    (for a slot layout shared across fits); otherwise the training levels do.
    """
    stages = []
    num_inputs = list(spec.numeric)
    if spec.numeric:
        exprs = []
        if spec.scale_numeric:
            stats = scaling_stats(train, spec.numeric)
            for c in spec.numeric:
                m, s = stats[c]
                exprs.append(f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `_num_{c}`")
        else:
            for c in spec.numeric:
                exprs.append(f"CAST(`{c}` AS DOUBLE) AS `_num_{c}`")
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))
        num_inputs = [f"_num_{c}" for c in spec.numeric]
    cat_vectors = []
    if spec.categorical:
        idx_cols = [f"_idx_{c}" for c in spec.categorical]
        cat_vectors = [f"_ohe_{c}" for c in spec.categorical]
        indexer = StringIndexer(
            inputCols=list(spec.categorical),
            outputCols=idx_cols,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        stages.append(indexer.fit(vocabulary.select(*spec.categorical)) if vocabulary is not None else indexer)
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=cat_vectors, dropLast=True))
    stages.append(VectorAssembler(inputCols=cat_vectors + num_inputs, outputCol=features_col))
    return stages


def slot_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Names of the encoded slots: ``column_level`` for categorical slots, the column for numerics."""
    names = []
    for stage in model.stages:
        if hasattr(stage, "labelsArray") and spec.categorical:
            for c, labels in zip(spec.categorical, stage.labelsArray):
                names.extend(f"{c}_{lv}" for lv in labels)
    names.extend(spec.numeric)
    return names


def slot_widths(model: PipelineModel, spec: FeatureSpec) -> list[int]:
    """How many encoded slots each input has: its levels, or one for a number."""
    levels = [len(labels) for stage in model.stages if hasattr(stage, "labelsArray") and spec.categorical for labels in stage.labelsArray]
    return levels + [1] * len(spec.numeric)


def encoded_cells(model: PipelineModel, spec: FeatureSpec, df: DataFrame) -> tuple[DataFrame, list[F.Column], list[F.Column]]:
    """``df`` with standardised numbers, the slot that each categorical input sets (null if none), and the numbers.

    It is the encoding of the pipeline's ``features`` without a vector for each row."""
    levels = [list(labels) for stage in model.stages if hasattr(stage, "labelsArray") and spec.categorical for labels in stage.labelsArray]
    slots, at = [], 0
    for c, labels in zip(spec.categorical, levels):
        pairs = [F.lit(v) for i, level in enumerate(labels) for v in (level, at + i)]
        slots.append(F.element_at(F.create_map(*pairs), F.col(c).cast("string")) if pairs else F.lit(None).cast("int"))
        at += len(labels)
    if spec.numeric:
        df = model.stages[0].transform(df)
    return df, slots, [F.col(f"_num_{c}") for c in spec.numeric]


def log_odds_shares(slots: Sequence[F.Column], numbers: Sequence[F.Column], coef: np.ndarray) -> list[F.Column]:
    """What each input adds to the log-odds, categorical inputs first."""
    if not len(coef):
        return [F.lit(0.0) for _ in slots]
    slopes = F.array(*[F.lit(float(c)) for c in coef])
    first = len(coef) - len(numbers)
    return [F.coalesce(F.get(slopes, slot), F.lit(0.0)) for slot in slots] + [x * F.lit(float(c)) for x, c in zip(numbers, coef[first:])]


def probability(intercept: float, shares: Sequence[F.Column]) -> F.Column:
    """P(label = 1) for what the inputs add to the log-odds."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(float(intercept)) + sum(shares, F.lit(0.0)))))


MODEL_SCHEMA = "categorical array<string>, numeric array<string>, scale_numeric boolean, intercept double, coef array<double>"


@dataclass
class FittedModel:
    """A fitted encoding pipeline plus either an MLlib estimator stage or linear coefficients."""

    pipeline: PipelineModel
    spec: FeatureSpec
    intercept: float | None = None
    coef: np.ndarray | None = None
    iterations: int = 0

    @property
    def is_linear(self) -> bool:
        return self.coef is not None

    def score(self, df: DataFrame, prob_col: str = "prob") -> DataFrame:
        """Append P(label = 1) as ``prob_col``; encoding columns are dropped again."""
        if self.is_linear:
            out, slots, numbers = encoded_cells(self.pipeline, self.spec, df)
            prob = probability(self.intercept, log_odds_shares(slots, numbers, self.coef))
            return out.withColumn(prob_col, prob).drop(*[f"_num_{c}" for c in self.spec.numeric])
        out = self.pipeline.transform(df)
        if "probability" in out.columns:
            out = out.withColumn(prob_col, vector_to_array(F.col("probability")).getItem(1))
        else:
            out = out.withColumn(prob_col, F.col("prediction"))
        drop = [c for c in out.columns if c.startswith(("_num_", "_idx_", "_ohe_"))]
        return out.drop(*drop, "features", "rawPrediction", "probability", "prediction")

    @property
    def estimator_model(self):
        return self.pipeline.stages[-1]

    def slot_names(self) -> list[str]:
        return slot_names(self.pipeline, self.spec)

    def shares(self, df: DataFrame, shares_col: str = "shares") -> DataFrame:
        """Append what each input adds to the log-odds of a linear model, in the order of ``inputs``."""
        out, slots, numbers = encoded_cells(self.pipeline, self.spec, df)
        return out.select(*df.columns, F.array(*log_odds_shares(slots, numbers, self.coef)).alias(shares_col))

    @property
    def inputs(self) -> list[str]:
        return [*self.spec.categorical, *self.spec.numeric]

    def terms(self) -> list[tuple[str, float]]:
        """('intercept', b0) then one (slot name, coefficient) per slot, for linear models."""
        return [("intercept", float(self.intercept))] + [(n, float(v)) for n, v in zip(self.slot_names(), self.coef)]

    def importances(self) -> list[tuple[str, float]]:
        return list(zip(self.slot_names(), [float(v) for v in self.estimator_model.featureImportances.toArray()]))

    def save(self, path: str) -> None:
        """Write the encoding pipeline (and estimator), the inputs and, for linear models, the coefficients."""
        self.pipeline.write().save(f"{path}/pipeline")
        coef = None if self.coef is None else [float(c) for c in self.coef]
        row = (self.spec.categorical, self.spec.numeric, self.spec.scale_numeric, self.intercept, coef)
        SparkSession.getActiveSession().createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.parquet(f"{path}/model")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedModel":
        """The model that :meth:`save` wrote; it gives the same scores."""
        row = spark.read.schema(MODEL_SCHEMA).parquet(f"{path}/model").first()
        spec = FeatureSpec(list(row["categorical"]), list(row["numeric"]), row["scale_numeric"])
        coef = None if row["coef"] is None else np.array(row["coef"])
        return FittedModel(PipelineModel.load(f"{path}/pipeline"), spec, row["intercept"], coef)


def int_array(items: Sequence[F.Column]) -> F.Column:
    return F.array(*items).cast("array<int>")


def double_array(items: Sequence[F.Column]) -> F.Column:
    return F.array(*items).cast("array<double>")


def _encoded_for_fit(data: DataFrame, spec: FeatureSpec, vocabulary: DataFrame | None):
    enc = Pipeline(stages=encoding_stages(data, spec, vocabulary=vocabulary)).fit(data)
    cells, slots, numbers = encoded_cells(enc, spec, data)
    encoded = cells.select(
        int_array(slots).alias("_slots"), double_array(numbers).alias("_x"), F.col("_label").alias("_y"), F.col("_weight").alias("_w")
    )
    n_features = len(slot_names(enc, spec))
    return enc, encoded, n_features


def fit_logistic(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = "label",
    class_weight: str | dict[int, float] | None = None,
    C: float = 1.0,
    vocabulary: DataFrame | None = None,
    tol: float = 1e-9,
) -> FittedModel:
    """L2 logistic regression, unpenalised intercept, minimising sum(w * logloss) + ||beta||^2 / (2C).

    The encoding is fitted with MLlib; the coefficients come from distributed Newton
    iterations over the encoded rows (packed once for all passes).
    """
    weights = balanced_weight_map(train, label) if class_weight == "balanced" else class_weight
    data = train.withColumn("_weight", weight_column(weights, label)).withColumn("_label", F.col(label).cast("double"))
    enc, encoded, d = _encoded_for_fit(data, spec, vocabulary)
    b0, b, it = fit_logistic_newton(encoded, "_x", "_y", d, weight="_w", l2=1.0 / C, tol=tol, slots="_slots")
    return FittedModel(enc, spec, intercept=b0, coef=b, iterations=it)


@dataclass
class LogisticVariants:
    """Logistic models that share one encoding; a slot that a variant does not use has the coefficient 0."""

    pipeline: PipelineModel
    spec: FeatureSpec
    intercepts: list[float]
    coefs: list[np.ndarray]

    def score(self, df: DataFrame, probs_col: str = "probs") -> DataFrame:
        """Append an array with each variant's P(label = 1)."""
        out, slots, numbers = encoded_cells(self.pipeline, self.spec, df)
        probs = [probability(b0, log_odds_shares(slots, numbers, coef)) for b0, coef in zip(self.intercepts, self.coefs)]
        return out.select(*df.columns, F.array(*probs).alias(probs_col))


def fit_logistic_variants(
    train: DataFrame,
    spec: FeatureSpec,
    weights: Sequence[F.Column],
    inputs: Sequence[Sequence[str] | None] | None = None,
    label: str = "label",
    C: float = 1.0,
) -> LogisticVariants:
    """Fits like :func:`fit_logistic` on the same rows, all in the passes of one.

    ``weights`` has each variant's weight of a row (0 leaves the row out) and ``inputs`` the columns that it
    uses (None: all of ``spec``). Numbers are standardised over all rows, so variants that leave rows out
    need a spec with raw numbers. A level that a variant never sees gets the coefficient 0, as in a fit without it.
    """
    enc = Pipeline(stages=encoding_stages(train, spec)).fit(train)
    owners = np.repeat([*spec.categorical, *spec.numeric], slot_widths(enc, spec))
    cols = [None if used is None else np.flatnonzero(np.isin(owners, list(used))) for used in inputs or [None] * len(weights)]
    cells, slots, numbers = encoded_cells(enc, spec, train.withColumn("_weights", F.array(*[w.cast("double") for w in weights])))
    encoded = cells.select(int_array(slots).alias("_slots"), double_array(numbers).alias("_x"), F.col(label).cast("double").alias("_y"), "_weights")
    fits = fit_logistics_newton(encoded, "_x", "_y", len(owners), "_weights", l2=1.0 / C, cols=cols, slots="_slots")
    coefs = []
    for used, (_, slopes, _) in zip(cols, fits):
        coef = np.zeros(len(owners))
        coef[slice(None) if used is None else used] = slopes
        coefs.append(coef)
    return LogisticVariants(enc, spec, [b0 for b0, _, _ in fits], coefs)


def fit_logistic_grouped(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = "label",
    class_weight: str | dict[int, float] | None = None,
    C: float = 1.0,
    vocabulary: DataFrame | None = None,
    tol: float = 1e-9,
) -> FittedModel:
    """The same optimum as :func:`fit_logistic`, fitted on identical rows collapsed into weights.

    For inputs with few distinct combinations (a call count alone) the training table
    shrinks to one row per (inputs, label) before the iterative fit, so each pass reads
    a handful of rows instead of the whole table.
    """
    cols = list(spec.categorical) + list(spec.numeric)
    grouped = train.groupBy(*cols, label).agg(F.count(F.lit(1)).cast("double").alias("_count"))
    if class_weight == "balanced":
        per_class = {int(r[0]): float(r[1]) for r in grouped.groupBy(label).agg(F.sum("_count")).collect()}
        n = sum(per_class.values())
        weights = {c: n / (2.0 * k) for c, k in per_class.items()}
    else:
        weights = class_weight
    data = grouped.withColumn("_weight", F.col("_count") * weight_column(weights, label)).withColumn(
        "_label", F.col(label).cast("double")
    )
    enc, encoded, d = _encoded_for_fit(data, spec, vocabulary)
    b0, b, it = fit_logistic_newton(encoded, "_x", "_y", d, weight="_w", l2=1.0 / C, tol=tol, slots="_slots")
    return FittedModel(enc, spec, intercept=b0, coef=b, iterations=it)


def fit_decision_tree(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = "label",
    max_depth: int = 6,
    min_leaf: int = 50,
    max_bins: int = 128,
    seed: int = 42,
    vocabulary: DataFrame | None = None,
    class_weight: str | dict[int, float] | None = None,
) -> FittedModel:
    """Gini classification tree; a row's score is its leaf's share of the weight of label 1.

    On a 0/1 label the variance splits of a regression tree are the Gini splits. A classifier
    would merge sibling leaves that predict the same class and lose their different shares.
    """
    weights = balanced_weight_map(train, label) if class_weight == "balanced" else class_weight
    data = train.withColumn("_label", F.col(label).cast("double")).withColumn("_weight", weight_column(weights, label))
    tree = DecisionTreeRegressor(
        weightCol="_weight",
        featuresCol="features",
        labelCol="_label",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=max_bins,
        impurity="variance",
        seed=seed,
    )
    return FittedModel(Pipeline(stages=encoding_stages(data, spec, vocabulary=vocabulary) + [tree]).fit(data), spec)


def fit_random_forest(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = "label",
    n_trees: int = 200,
    max_depth: int = 30,
    min_leaf: int = 1,
    max_bins: int = 64,
    seed: int = 42,
    vocabulary: DataFrame | None = None,
    max_memory_mb: int = 2048,
) -> FittedModel:
    """Bootstrapped forest with the square root of the slot count tried per split.

    Trees grow level by level over the whole forest; a larger node-statistics budget lets
    one pass over the data split more nodes, and cached node ids avoid re-walking trees.
    """
    data = train.withColumn("_label", F.col(label).cast("double"))
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol="_label",
        numTrees=n_trees,
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        maxBins=max_bins,
        bootstrap=True,
        impurity="variance",
        seed=seed,
        maxMemoryInMB=max_memory_mb,
        cacheNodeIds=True,
    )
    return FittedModel(Pipeline(stages=encoding_stages(data, spec, vocabulary=vocabulary) + [forest]).fit(data), spec)


def gaussian_nb_scores(
    train: DataFrame, test: DataFrame, features: Sequence[str], label: str = "label", prob_col: str = "prob"
) -> DataFrame:
    """Gaussian naive Bayes P(label = 1) for every test row.

    Per class: prior, mean and population variance of each feature; every variance is
    increased by 1e-9 times the largest feature variance over all training rows. The
    statistics are one grouped aggregate (two rows), attached to the test rows by broadcast.
    """
    stats = train.groupBy(F.col(label).cast("int").alias("_cls")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(c).alias(f"_m_{c}") for c in features],
        *[F.var_pop(c).alias(f"_v_{c}") for c in features],
    )
    overall = train.agg(F.greatest(*[F.var_pop(c) for c in features]).alias("_maxvar")) if len(features) > 1 else train.agg(
        F.var_pop(features[0]).alias("_maxvar")
    )
    total = stats.agg(F.sum("_n").alias("_total"))
    joint_parts = []
    for cls in (0, 1):
        s = stats.where(F.col("_cls") == cls).select(
            F.col("_n").alias(f"_n{cls}"),
            *[F.col(f"_m_{c}").alias(f"_m{cls}_{c}") for c in features],
            *[F.col(f"_v_{c}").alias(f"_v{cls}_{c}") for c in features],
        )
        joint_parts.append(s)
    scored = test
    for part in (*joint_parts, overall, total):
        scored = attach_row(scored, part, how="left")
    eps = F.lit(1e-9) * F.col("_maxvar")

    def log_joint(cls: int) -> F.Column:
        expr = F.log(F.col(f"_n{cls}") / F.col("_total"))
        for c in features:
            var = F.col(f"_v{cls}_{c}") + eps
            expr = expr - F.lit(0.5) * F.log(F.lit(2.0 * 3.141592653589793) * var) - F.pow(
                F.col(c).cast("double") - F.col(f"_m{cls}_{c}"), 2
            ) / (F.lit(2.0) * var)
        return expr

    l0 = F.coalesce(log_joint(0), F.lit(float("-inf")))
    l1 = F.coalesce(log_joint(1), F.lit(float("-inf")))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))
    return scored.select(*test.columns, prob.alias(prob_col))

