"""Profiling jobs over the curated contacts (and the older contact layout)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.functions.columns import label_from
from callwise.operators import profile as P
from callwise.operators.features import category_levels
from callwise.plans.inputs import labelled
from callwise.plans.sql_common import CURATED_CTE
from callwise.presets import (
    CAMPAIGN_TRAITS,
    CLIENT_TRAITS,
    AGE_EDGES,
    AGE_LABELS,
    CALL_EDGES,
    CALL_LABELS,
    CATEGORICAL_INPUTS,
    LEGACY_PDAYS_NEVER,
    MODEL_INPUTS,
    NUMERIC_INPUTS,
    PDAYS_NEVER,
    PROFILE_NUMERICS,
)
from callwise.sources.contacts import CONTACT_LOG_SCHEMA
from callwise.sources.tables import read_table

# Features whose single values are scored for lift: the categoricals plus two numerics read as text.
LIFT_FEATURES = CATEGORICAL_INPUTS + ["campaign", "pdays"]


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and overall positive rate of the curated contact table."""
    return P.table_overview(labelled(spark, data_dir), CONTACT_LOG_SCHEMA.fieldNames())


TABLE_OVERVIEW_SQL = f"""
WITH {CURATED_CTE}
SELECT count(*)::BIGINT AS row_count, 27 AS column_count,
       ['contact_id', 'client_id', 'campaign_id', 'contact_ts', 'loaded_at', 'age', 'job', 'marital', 'education',
        'credit_default', 'housing', 'loan', 'contact', 'month', 'day_of_week', 'duration', 'campaign', 'pdays',
        'previous', 'poutcome', 'emp_var_rate', 'cons_price_idx', 'cons_conf_idx', 'euribor3m', 'nr_employed', 'y',
        'agent_note'] AS column_names,
       sum(label) / count(*) AS positive_rate
FROM labelled
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares overall and per contact channel."""
    return P.class_distribution(labelled(spark, data_dir), "y", "contact")


CLASS_DISTRIBUTION_SQL = f"""
WITH {CURATED_CTE},
s AS (SELECT 'all' AS scope, y FROM curated UNION ALL SELECT contact AS scope, y FROM curated WHERE contact IS NOT NULL)
SELECT scope, y, count(*)::BIGINT AS row_count, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS pct
FROM s GROUP BY scope, y
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column."""
    return P.numeric_summary(labelled(spark, data_dir), PROFILE_NUMERICS)


def _unpivot_sql(cols, value_expr="CAST({c} AS DOUBLE)", extra=""):
    parts = [f"SELECT '{c}' AS column_name, {value_expr.format(c=c)} AS value{extra} FROM labelled" for c in cols]
    return "\nUNION ALL ".join(parts)


NUMERIC_SUMMARY_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(PROFILE_NUMERICS)})
SELECT column_name, count(value)::BIGINT AS n, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name
"""


def conversion_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate of every value of each categorical input, exactly as stored."""
    return P.conversion_rate_by(labelled(spark, data_dir), CATEGORICAL_INPUTS)


CONVERSION_RATE_BY_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(CATEGORICAL_INPUTS, "{c}", ", label")})
SELECT column_name AS feature, value, count(*)::BIGINT AS rows, sum(label)::BIGINT AS positives,
       sum(label) / count(*) AS conversion_rate
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
"""


def _segments():
    return {
        "age_group": P.binned_label(F.col("age"), AGE_EDGES, AGE_LABELS),
        "job": F.col("job"),
        "marital": F.col("marital"),
        "education": F.col("education"),
        "contact": F.col("contact"),
        "prior_contact": F.when(F.col("pdays") != PDAYS_NEVER, F.lit("true")).otherwise(F.lit("false")),
    }


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment tables for age group, job, marital, education, channel and prior contact."""
    return P.segment_profile(labelled(spark, data_dir), _segments(), {"age_group": AGE_LABELS})


SEGMENT_PROFILE_SQL = f"""
WITH {CURATED_CTE},
seg AS (
    SELECT 'age_group' AS segment,
           CASE WHEN age >= 18 AND age < 25 THEN '18-25' WHEN age >= 25 AND age < 35 THEN '26-35'
                WHEN age >= 35 AND age < 45 THEN '36-45' WHEN age >= 45 AND age < 55 THEN '46-55'
                WHEN age >= 55 AND age < 65 THEN '56-65' WHEN age >= 65 AND age < 75 THEN '66-75'
                WHEN age >= 75 AND age < 100 THEN '76+' END AS value, label FROM labelled
    UNION ALL SELECT 'job', job, label FROM labelled
    UNION ALL SELECT 'marital', marital, label FROM labelled
    UNION ALL SELECT 'education', education, label FROM labelled
    UNION ALL SELECT 'contact', contact, label FROM labelled
    UNION ALL SELECT 'prior_contact', CASE WHEN pdays <> 999 THEN 'true' ELSE 'false' END, label FROM labelled
),
agg AS (SELECT segment, value, count(*) AS row_count, sum(label) AS yes_count FROM seg WHERE value IS NOT NULL GROUP BY ALL),
lv AS (SELECT 'age_group' AS segment, unnest(['18-25', '26-35', '36-45', '46-55', '56-65', '66-75', '76+']) AS value),
full_ AS (SELECT coalesce(a.segment, lv.segment) AS segment, coalesce(a.value, lv.value) AS value,
                 coalesce(a.row_count, 0) AS row_count, coalesce(a.yes_count, 0) AS yes_count
          FROM agg a FULL JOIN lv ON a.segment = lv.segment AND a.value = lv.value),
n AS (SELECT count(*) AS n FROM curated)
SELECT segment, value, row_count::BIGINT AS row_count, round_even(100.0 * row_count / n.n, 2) AS pct_of_all,
       yes_count::BIGINT AS yes_count,
       round_even(CASE WHEN row_count = 0 THEN 0 ELSE 100.0 * yes_count / row_count END, 2) AS yes_rate_pct
FROM full_, n
"""


def crosstab_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit default, housing and personal loan against the outcome, with All margins."""
    return P.crosstab_with_margins(labelled(spark, data_dir), ["credit_default", "housing", "loan"])


CROSSTAB_WITH_MARGINS_SQL = f"""
WITH {CURATED_CTE},
long AS (
    SELECT 'credit_default' AS feature, credit_default AS value, y FROM curated
    UNION ALL SELECT 'housing', housing, y FROM curated
    UNION ALL SELECT 'loan', loan, y FROM curated
),
per AS (
    SELECT feature, value, count(*) FILTER (WHERE y = 'no') AS no_count, count(*) FILTER (WHERE y = 'yes') AS yes_count
    FROM long WHERE value IS NOT NULL GROUP BY feature, value
),
allrows AS (SELECT feature, 'All' AS value, sum(no_count) AS no_count, sum(yes_count) AS yes_count FROM per GROUP BY feature)
SELECT feature, value, no_count::BIGINT AS no_count, yes_count::BIGINT AS yes_count,
       (no_count + yes_count)::BIGINT AS all_count
FROM (SELECT * FROM per UNION ALL SELECT * FROM allrows)
"""


def binned_call_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response per call-count bracket: 1, 2, 3, 4-5, 6-10, 11-20 and 21+ contacts."""
    return P.binned_conversion(labelled(spark, data_dir), "campaign", CALL_EDGES, CALL_LABELS)


BINNED_CALL_CONVERSION_SQL = f"""
WITH {CURATED_CTE},
b AS (
    SELECT CASE WHEN campaign > 0 AND campaign <= 1 THEN 0 WHEN campaign > 1 AND campaign <= 2 THEN 1
                WHEN campaign > 2 AND campaign <= 3 THEN 2 WHEN campaign > 3 AND campaign <= 5 THEN 3
                WHEN campaign > 5 AND campaign <= 10 THEN 4 WHEN campaign > 10 AND campaign <= 20 THEN 5
                WHEN campaign > 20 THEN 6 END AS bin_index, label
    FROM labelled
),
lv AS (
    SELECT * FROM (VALUES (0, '1 contact'), (1, '2 contacts'), (2, '3 contacts'), (3, '4-5 contacts'),
                          (4, '6-10 contacts'), (5, '11-20 contacts'), (6, '21+ contacts')) t(bin_index, bin_label)
)
SELECT lv.bin_index::INT AS bin_index, lv.bin_label, count(b.bin_index)::BIGINT AS row_count,
       coalesce(sum(b.label), 0)::BIGINT AS yes_count,
       CASE WHEN count(b.bin_index) > 0 THEN 100.0 * sum(b.label) / count(b.bin_index) END AS yes_rate_pct
FROM lv LEFT JOIN b ON b.bin_index = lv.bin_index GROUP BY lv.bin_index, lv.bin_label
"""


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width age bins from the smallest to the largest age."""
    return P.histogram(labelled(spark, data_dir), "age", 30)


AGE_HISTOGRAM_SQL = f"""
WITH {CURATED_CTE},
v AS (SELECT CAST(age AS DOUBLE) AS v FROM curated WHERE age IS NOT NULL),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, hi, (hi - lo) / 30.0 AS w FROM r),
g AS (SELECT i AS bin_index FROM range(30) t(i)),
e AS (SELECT bin_index, lo + bin_index * w AS bin_start,
             CASE WHEN bin_index = 29 THEN hi ELSE lo + (bin_index + 1) * w END AS bin_end FROM g, w)
SELECT e.bin_index::INT AS bin_index, e.bin_start, e.bin_end,
       (SELECT count(*) FROM v WHERE v.v >= e.bin_start AND (v.v < e.bin_end OR (e.bin_index = 29 AND v.v <= e.bin_end)))::BIGINT AS row_count
FROM e
"""


def converter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many calls converted clients needed: count, mean, median, min, max."""
    return P.converter_stats(labelled(spark, data_dir))


CONVERTER_STATS_SQL = f"""
WITH {CURATED_CTE}
SELECT count(*)::BIGINT AS converters, avg(campaign) AS mean_calls, median(campaign)::DOUBLE AS median_calls,
       min(campaign)::INT AS min_calls, max(campaign)::INT AS max_calls
FROM labelled WHERE label = 1
"""


def rate_with_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate per job with a 95% bootstrap interval (1000 resamples, fixed seed)."""
    return P.rate_with_interval(labelled(spark, data_dir), "job").withColumnRenamed("job", "job")


def feature_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, default and options of each of the 19 inputs, over all curated contacts."""
    df = labelled(spark, data_dir)
    cats = [c for c in MODEL_INPUTS if c in CATEGORICAL_INPUTS]
    nums = [c for c in MODEL_INPUTS if c in NUMERIC_INPUTS]
    out = P.feature_defaults(df, cats, nums)
    order = spark.createDataFrame([(c, i) for i, c in enumerate(MODEL_INPUTS)], "feature string, _o int")
    return out.join(F.broadcast(order), "feature").orderBy("_o").drop("_o")


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored values of each categorical input with their counts."""
    return category_levels(labelled(spark, data_dir), CATEGORICAL_INPUTS)


CATEGORY_DOMAINS_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(CATEGORICAL_INPUTS, "{c}")})
SELECT column_name, value, count(*)::BIGINT AS value_count FROM long WHERE value IS NOT NULL GROUP BY ALL
"""


def typical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st, 50th and 99th percentiles of each numeric input."""
    return P.quantile_table(labelled(spark, data_dir), NUMERIC_INPUTS, [0.01, 0.5, 0.99], ["p01", "p50", "p99"])


TYPICAL_RANGES_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(NUMERIC_INPUTS)})
SELECT column_name, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.99) AS p99
FROM long GROUP BY column_name
"""


def approx_typical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch 1st, 50th and 99th percentiles of each numeric input in one pass."""
    return P.approx_quantile_table(labelled(spark, data_dir), NUMERIC_INPUTS, [0.01, 0.5, 0.99], ["p01", "p50", "p99"])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric column with the outcome, strongest first."""
    return P.target_correlation(labelled(spark, data_dir), PROFILE_NUMERICS)


TARGET_CORRELATION_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(PROFILE_NUMERICS, extra=", CAST(label AS DOUBLE) AS label")}),
r AS (
    SELECT column_name, count(value)::BIGINT AS n,
           CASE WHEN var_pop(value) > 0 AND var_pop(label) FILTER (WHERE value IS NOT NULL) > 0
                THEN corr(value, label) END AS r
    FROM long GROUP BY column_name
)
SELECT column_name, n, r,
       row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name)::INT AS abs_rank
FROM r
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns, 100 ordered pairs."""
    return P.correlation_matrix(labelled(spark, data_dir), PROFILE_NUMERICS)


def _pair_sql(a: str, b: str) -> str:
    if a == b:
        return f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) > 0 THEN 1.0 END AS r FROM curated"
    return (
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
        f"THEN corr({a}, {b}) END AS r FROM curated"
    )


CORRELATION_MATRIX_SQL = f"""
WITH {CURATED_CTE}
""" + "\nUNION ALL ".join(_pair_sql(a, b) for a in PROFILE_NUMERICS for b in PROFILE_NUMERICS)


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-value segments with at least 80 contacts: conversion and lift over the overall rate."""
    return P.segment_lift(labelled(spark, data_dir), LIFT_FEATURES, min_count=80)


SEGMENT_LIFT_SQL = f"""
WITH {CURATED_CTE},
long AS ({_unpivot_sql(LIFT_FEATURES, "CAST({c} AS VARCHAR)", ", label")}),
base AS (SELECT avg(label) AS base FROM labelled),
g AS (SELECT column_name AS feature, value, count(*) AS row_count, avg(label) AS conversion
      FROM long WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) >= 80)
SELECT feature, value, row_count::BIGINT AS row_count, conversion, conversion / base AS lift FROM g, base
"""


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten segments with the highest lift."""
    lifts = segment_lift(spark, data_dir)
    return P.top_by(lifts, 10, [F.col("lift").desc(), F.col("feature").asc(), F.col("value").asc()]).select(
        "rank", "feature", "value", "row_count", "conversion", "lift"
    )


TOP_SEGMENTS_SQL = f"""
WITH s AS ({SEGMENT_LIFT_SQL})
SELECT row_number() OVER (ORDER BY lift DESC, feature, value)::INT AS rank, feature, value, row_count, conversion, lift
FROM s ORDER BY lift DESC, feature, value LIMIT 10
"""

# Categorical columns of the older contact layout.
LEGACY_FEATURES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]


def legacy_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion profile on the older 17-column layout (pdays -1 means never contacted)."""
    df = read_table(spark, data_dir, "legacy_contacts").withColumn("label", label_from("y"))
    df = df.withColumn("prior_contact", F.when(F.col("pdays") != LEGACY_PDAYS_NEVER, F.lit("true")).otherwise(F.lit("false")))
    return P.conversion_rate_by(df, LEGACY_FEATURES + ["prior_contact"])


LEGACY_LAYOUT_PROFILE_SQL = """
WITH l AS (
    SELECT *, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label,
           CASE WHEN pdays <> -1 THEN 'true' ELSE 'false' END AS prior_contact
    FROM legacy_contacts
),
long AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, label FROM l" for c in LEGACY_FEATURES + ["prior_contact"]
) + """
)
SELECT feature, value, count(*)::BIGINT AS rows, sum(label)::BIGINT AS positives, sum(label) / count(*) AS conversion_rate
FROM long WHERE value IS NOT NULL GROUP BY feature, value
"""


def campaign_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign run: contacts, distinct clients, conversions and rate against the plan.

    campaign_runs has a fixed, small number of rows, so it is broadcast.
    """
    runs = F.broadcast(read_table(spark, data_dir, "campaign_runs"))
    cols = ["campaign_id", "client_id", "label", "loaded_at", "contact_ts"]
    return P.group_overview(labelled(spark, data_dir).select(*cols), runs)


CAMPAIGN_OVERVIEW_SQL = f"""
WITH {CURATED_CTE},
a AS (
    SELECT campaign_id, count(*) AS contacts, count(DISTINCT client_id) AS clients, sum(label) AS conversions,
           count(*) FILTER (WHERE loaded_at > contact_ts + INTERVAL 7 DAY) AS late_rows
    FROM labelled GROUP BY campaign_id
)
SELECT r.campaign_id, r.campaign_code, r.product, coalesce(a.contacts, 0)::BIGINT AS contacts,
       coalesce(a.clients, 0)::BIGINT AS clients, coalesce(a.conversions, 0)::BIGINT AS conversions,
       CASE WHEN a.contacts > 0 THEN a.conversions / a.contacts END AS conversion_rate,
       coalesce(a.contacts, 0) / r.planned_contacts AS plan_ratio, coalesce(a.late_rows, 0)::BIGINT AS late_rows
FROM campaign_runs r LEFT JOIN a USING (campaign_id)
"""


def client_campaign_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and lift of every pair of a client trait and a campaign trait that at least 80 contacts share."""
    found = P.paired_lift(labelled(spark, data_dir), CLIENT_TRAITS, CAMPAIGN_TRAITS, min_count=80)
    return found.toDF("client_feature", "client_value", "campaign_feature", "campaign_value", "row_count", "conversion", "lift")


CLIENT_CAMPAIGN_COMBOS_SQL = f"""
WITH {CURATED_CTE},
pairs AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS client_feature, {a}::VARCHAR AS client_value, '{b}' AS campaign_feature, {b}::VARCHAR AS campaign_value, label FROM labelled"
    for a in CLIENT_TRAITS
    for b in CAMPAIGN_TRAITS
) + """
)
SELECT client_feature, client_value, campaign_feature, campaign_value, count(*)::BIGINT AS row_count, avg(label) AS conversion,
       avg(label) / nullif((SELECT avg(label) FROM labelled), 0) AS lift
FROM pairs WHERE client_value IS NOT NULL AND campaign_value IS NOT NULL
GROUP BY ALL HAVING count(*) >= 80
"""
