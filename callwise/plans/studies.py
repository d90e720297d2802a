"""Whole study runs: each writes its result tables as one report set and returns an index of them.

A report set is a folder of parquet tables under the given output folder (by default a
new folder under the session's shared folder). The returned index has one row per table:
study, table name, path and row count.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from callwise.plans import calls, modeling, profile, scores, selection
from callwise.plans.curation import ingest
from callwise.plans.inputs import copy_setting
from callwise.session import scratch_path

Job = Callable[[SparkSession, str], DataFrame]


def write_report(spark: SparkSession, study: str, data_dir: str, jobs: dict[str, Job], out_dir: str | None = None) -> DataFrame:
    """Run each job, write its table under ``out_dir/<name>`` and return the index of the set.

    The curated contacts and the split model frame are written once at the start and every
    job of the study reads those copies instead of curating and splitting again.
    """
    root = out_dir or scratch_path(spark, study)
    index = []
    with shared_inputs(spark, data_dir, root):
        for name, job in jobs.items():
            path = f"{root}/{name}"
            job(spark, data_dir).write.mode("errorifexists").parquet(path)
            index.append((study, name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "study string, table_name string, path string, row_count bigint")


@contextmanager
def shared_inputs(spark: SparkSession, data_dir: str, root: str):
    """Write the curated contacts and the split frame under ``root`` and point the session at them."""
    settings = {copy_setting(kind, data_dir): f"{root}/_{kind}" for kind in ("curated", "split")}
    previous = {k: spark.conf.get(k, None) for k in settings}
    (curated_key, curated_path), (split_key, split_path) = settings.items()
    try:
        ingest(spark, data_dir, curated_path)
        spark.conf.set(curated_key, curated_path)
        modeling.split_frame(spark, data_dir).write.mode("errorifexists").parquet(split_path)
        spark.conf.set(split_key, split_path)
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


PROFILE_TABLES: dict[str, Job] = {
    "table_overview": profile.table_overview,
    "class_distribution": profile.class_distribution,
    "numeric_summary": profile.numeric_summary,
    "conversion_rate_by": profile.conversion_rate_by,
    "segment_profile": profile.segment_profile,
    "crosstab_with_margins": profile.crosstab_with_margins,
    "binned_call_conversion": profile.binned_call_conversion,
    "age_histogram": profile.age_histogram,
    "rate_with_interval": profile.rate_with_interval,
    "target_correlation": profile.target_correlation,
    "correlation_matrix": profile.correlation_matrix,
}

CALL_COUNT_TABLES: dict[str, Job] = {
    "response_curve": calls.response_curve,
    "peak_exposure": calls.peak_exposure,
    "first_drop_below_peak": calls.first_drop_below_peak,
    "hard_stop": calls.hard_stop,
    "reduction_thresholds": calls.reduction_thresholds,
    "converter_stats": profile.converter_stats,
    "fit_call_count_logistic": calls.fit_call_count_logistic,
    "probability_curve": calls.probability_curve,
    "polynomial_trend": calls.polynomial_trend,
    "before_after_peak": calls.before_after_peak,
    "call_advice": calls.call_advice,
}

HIGH_RESPONSE_TABLES: dict[str, Job] = {
    "fit_response_logistic": modeling.fit_response_logistic,
    "cross_val_predict": modeling.cross_val_predict,
    "decile_lift": scores.decile_lift,
    "capacity_cutoff": scores.capacity_cutoff,
    "compare_models": modeling.compare_models,
}

FEATURE_SELECTION_TABLES: dict[str, Job] = {
    "target_correlation": profile.target_correlation,
    "mutual_information": selection.mutual_information,
    "pca_projection": modeling.pca_projection,
    "forest_importance": modeling.forest_importance,
    "recursive_elimination": selection.recursive_elimination,
    "compare_feature_sets": selection.compare_feature_sets,
    "compare_models": modeling.compare_models,
    "boosting_importance": modeling.boosting_importance,
    "select_source_columns": selection.select_source_columns,
}



def profile_contacts_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overview, class balance, summaries, segments, crosstabs, binned rates and correlations."""
    return write_report(spark, "profile_contacts_report", data_dir, PROFILE_TABLES, out_dir)


def call_count_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response curve, peak, stop rules, call-count model and evaluation, trend, before/after and advice."""
    return write_report(spark, "call_count_study", data_dir, CALL_COUNT_TABLES, out_dir)


def high_response_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-feature model, five-fold check, decile lift, capacity cutoff and the model comparison.

    Decile lift and capacity use the scores the deployed models logged.
    """
    return write_report(spark, "high_response_study", data_dir, HIGH_RESPONSE_TABLES, out_dir)


def feature_selection_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correlation, information, PCA, forest importance, elimination, set and model comparison, boosting choice.

    The column choice reads the stored boosting importances instead of refitting the boosting model.
    """
    root = out_dir or scratch_path(spark, "feature_selection_study")
    jobs = dict(FEATURE_SELECTION_TABLES)
    jobs["select_source_columns"] = lambda s, d: selection.select_source_columns(
        s, d, s.read.parquet(f"{root}/boosting_importance")
    )
    return write_report(spark, "feature_selection_study", data_dir, jobs, root)


def feature_combo_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Permutation importances, rolled-up segment lift, top-k sweep, best-k refit and class-weight sweep.

    Each step reads the stored table of the step it depends on rather than recomputing it.
    """
    root = out_dir or scratch_path(spark, "feature_combo_study")

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    jobs: dict[str, Job] = {
        "permutation_importance": selection.permutation_importance,
        "top_feature_segment_lift": lambda s, d: selection.top_feature_segment_lift(s, d, stored("permutation_importance")),
        "permutation_importance_auc": selection.permutation_importance_auc,
        "top_k_sweep": lambda s, d: selection.top_k_sweep(s, d, stored("permutation_importance_auc")),
        "refit_best_k": lambda s, d: selection.refit_best_k(s, d, stored("top_k_sweep")),
        "class_weight_sweep": modeling.class_weight_sweep,
    }
    return write_report(spark, "feature_combo_study", data_dir, jobs, root)
