"""How many calls are worth making: the call-count jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.operators import curve as C
from callwise.operators.evaluation import roc_auc
from callwise.operators.models import FeatureSpec, fit_logistic_grouped
from callwise.operators.splits import random_split
from callwise.functions.scalars import attach_row
from callwise.plans.inputs import labelled
from callwise.plans.sql_common import CURATED_CTE


def _calls_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).select("contact_id", "campaign", "label")


def response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per call count with at least 10 contacts."""
    return C.response_curve(_calls_input(spark, data_dir))


RESPONSE_CURVE_SQL = f"""
WITH {CURATED_CTE}
SELECT campaign AS calls, count(*)::BIGINT AS total, sum(label)::BIGINT AS yes_count,
       sum(label) / count(*) AS conversion_rate
FROM labelled WHERE campaign IS NOT NULL GROUP BY campaign HAVING count(*) >= 10
"""


def peak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supported call count with the highest conversion (ties to fewer calls)."""
    return C.peak_exposure(response_curve(spark, data_dir))


PEAK_EXPOSURE_SQL = f"""
WITH curve AS ({RESPONSE_CURVE_SQL})
SELECT * FROM curve ORDER BY conversion_rate DESC, calls ASC LIMIT 1
"""


def first_drop_below_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """First call count after the peak converting below half the peak rate."""
    return C.first_drop_below_peak(response_curve(spark, data_dir), 0.5)


FIRST_DROP_BELOW_PEAK_SQL = f"""
WITH curve AS ({RESPONSE_CURVE_SQL}),
peak AS (SELECT calls AS peak_calls, conversion_rate AS peak_rate FROM curve ORDER BY conversion_rate DESC, calls LIMIT 1)
SELECT calls, conversion_rate, peak_calls, peak_rate FROM curve, peak
WHERE calls > peak_calls AND conversion_rate < 0.5 * peak_rate ORDER BY calls LIMIT 1
"""


def hard_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """First supported call count converting below 1%."""
    return C.hard_stop(response_curve(spark, data_dir), 0.01)


HARD_STOP_SQL = f"""
WITH curve AS ({RESPONSE_CURVE_SQL})
SELECT calls, conversion_rate FROM curve WHERE conversion_rate < 0.01 ORDER BY calls LIMIT 1
"""


def reduction_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 5/15/29/36% drop from the peak: first post-peak crossing and the advised last call."""
    return C.reduction_thresholds(response_curve(spark, data_dir))


REDUCTION_THRESHOLDS_SQL = f"""
WITH curve AS ({RESPONSE_CURVE_SQL}),
peak AS (SELECT calls AS peak_calls, conversion_rate AS peak_rate FROM curve ORDER BY conversion_rate DESC, calls LIMIT 1),
t AS (SELECT p.pct, peak_calls, peak_rate * (1 - p.pct / 100.0) AS target_rate
      FROM (VALUES (5), (15), (29), (36)) p(pct) LEFT JOIN peak ON TRUE)
SELECT t.pct::INT AS pct, t.target_rate, min(c.calls)::INT AS crossing_calls,
       arg_min(c.conversion_rate, c.calls) AS crossing_rate, (min(c.calls) - 1)::INT AS stop_after
FROM t LEFT JOIN curve c ON c.calls > t.peak_calls AND c.conversion_rate < t.target_rate
GROUP BY t.pct, t.target_rate
"""


def before_after_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts at or before the peak call count against those after it."""
    counts = C.call_counts(_calls_input(spark, data_dir)).cache()
    return C.before_after_peak(counts, C.supported(counts))


BEFORE_AFTER_PEAK_SQL = f"""
WITH {CURATED_CTE},
curve AS (
    SELECT campaign AS calls, sum(label) / count(*) AS rate
    FROM labelled WHERE campaign IS NOT NULL GROUP BY campaign HAVING count(*) >= 10
),
peak AS (SELECT calls AS peak_calls FROM curve ORDER BY rate DESC, calls LIMIT 1),
sides AS (
    SELECT CASE WHEN campaign <= (SELECT peak_calls FROM peak) THEN 'before' ELSE 'after' END AS side, label
    FROM labelled
),
agg AS (
    SELECT s.side, count(x.side)::BIGINT AS total, coalesce(sum(x.label), 0)::BIGINT AS yes_count,
           CASE WHEN count(x.side) > 0 THEN sum(x.label) / count(x.side) END AS rate
    FROM (VALUES ('before'), ('after')) s(side) LEFT JOIN sides x ON x.side = s.side GROUP BY s.side
),
g AS (
    SELECT max(rate) FILTER (WHERE side = 'before') - max(rate) FILTER (WHERE side = 'after') AS gap,
           max(rate) FILTER (WHERE side = 'before') AS before_rate
    FROM agg
)
SELECT side, total, yes_count, rate, g.gap,
       CASE WHEN g.before_rate <> 0 THEN g.gap / g.before_rate END AS relative_drop
FROM agg, g
"""


def polynomial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cubic trend of the unfiltered conversion rate on call count up to 20 calls, with in-sample R squared."""
    return C.polynomial_trend(C.call_counts(_calls_input(spark, data_dir)))


def call_count_model(spark: SparkSession, data_dir: str, balanced: bool = True):
    """Class-balanced L2 logistic (C = 1) of a yes on campaign, fitted on the seeded random 80%.

    Returns the fitted model and the split table.
    """
    split = random_split(_calls_input(spark, data_dir), test_size=0.2, seed=42)
    train = split.where(F.col("split") == "train")
    model = fit_logistic_grouped(train, FeatureSpec([], ["campaign"], scale_numeric=False), class_weight="balanced" if balanced else None)
    return model, split


def _intercept_slope(model) -> tuple[float, float]:
    terms = dict(model.terms())
    return terms["intercept"], terms["campaign"]


def fit_call_count_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the call-count model and its exact AUC on the held-out 20%."""
    model, split = call_count_model(spark, data_dir)
    a, b = _intercept_slope(model)
    test = split.where(F.col("split") == "test").withColumn("score", F.col("campaign") * F.lit(b))
    auc = roc_auc(test.withColumn("_g", F.lit(0)), ["_g"], "label", "score").select("auc")
    terms = spark.createDataFrame([("intercept", a), ("campaign", b)], "term string, coefficient double")
    return attach_row(terms, auc.select(F.col("auc").alias("test_auc")), how="left")


def probability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-count model's P(yes) for 1 to 20 calls."""
    model, _ = call_count_model(spark, data_dir)
    a, b = _intercept_slope(model)
    return C.probability_curve(spark, a, b, 20)


def call_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice tiers for 1, 3, 5 and 10 calls against the peak, with model and observed rates."""
    counts = C.call_counts(_calls_input(spark, data_dir)).cache()
    model, _ = call_count_model(spark, data_dir)
    a, b = _intercept_slope(model)
    return C.call_advice(counts, C.supported(counts), a, b)


def response_curve_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supported response curve of every campaign run, each run's peak flagged."""
    df = labelled(spark, data_dir).select("campaign_id", "campaign", "label")
    return C.response_curve_by_group(df, "campaign_id")


RESPONSE_CURVE_BY_CAMPAIGN_SQL = f"""
WITH {CURATED_CTE},
c AS (
    SELECT campaign_id, campaign AS calls, count(*)::BIGINT AS total, sum(label)::BIGINT AS yes_count,
           sum(label) / count(*) AS conversion_rate
    FROM labelled WHERE campaign IS NOT NULL GROUP BY campaign_id, campaign HAVING count(*) >= 10
)
SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY conversion_rate DESC, calls) = 1 AS is_peak FROM c
"""
