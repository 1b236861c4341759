"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``.sql`` file computes one result over the input tables registered as
views under their own names.  A file may embed another as a subquery with a
``{name}`` placeholder, resolved recursively by :func:`load`.  Tests compare
every job with its SQL.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")

# Which SQL file states the result of which job.
JOB_SQL = {
    "ingest_students": "current_student_records",
    "merge_student_updates": "current_student_records",
    "quarantine_students": "quarantined_student_rows",
    "student_history": "student_version_periods",
    "request_drift_by_month": "request_value_drift",
    "best_threshold_by_run": "best_score_cutoffs",
    "column_kinds": "student_column_kinds",
    "decode_labels": "placement_code_counts",
    "engineered_features": "engineered_training_features",
    "select_feature_set": "salary_feature_set",
    "positive_salary_cohort": "positive_salary_cohort",
    "placed_cohort": "placed_cohort",
    "training_serving_skew": "serving_formula_drift",
    "dataset_kpis": "dataset_headline_figures",
    "default_profile": "default_student_profile",
    "salary_histogram": "placed_salary_histogram",
    "scatter_points": "cgpa_skill_scatter_counts",
    "correlation_matrix": "pearson_correlation_matrix",
    "placed_salary_quartiles": "placed_salary_quartiles",
    "classification_report_by_run": "classification_report",
    "cv_f1_by_run": "cross_validated_f1",
    "regression_report_by_run": "regression_report",
    "neg_rmse_log_by_run": "log_rmse_by_fold",
    "salary_back_transform": "salary_back_transform",
    "stratified_holdout_split": "stratified_holdout_membership",
    "stratified_kfold": "placement_fold_membership",
    "kfold": "salary_fold_membership",
    "align_split": "aligned_salary_split",
    "balanced_class_weights": "balanced_class_weights",
    "standard_scale": "standardised_inputs",
    "scaled_feature_vectors": "scaled_input_vectors",
    "tree_feature_vectors": "tree_input_vectors",
}

# Jobs whose result is a projection of a shared SQL result.
JOB_PROJECTIONS = {
    "accuracy_by_run": ("holdout_confusion_metrics", "run_id, rows, accuracy"),
    "balanced_accuracy_by_run": ("holdout_confusion_metrics", "run_id, balanced_accuracy"),
    "precision_by_run": ("holdout_confusion_metrics", "run_id, precision"),
    "recall_by_run": ("holdout_confusion_metrics", "run_id, recall"),
    "f1_by_run": ("holdout_confusion_metrics", "run_id, f1"),
    "roc_auc_by_run": ("holdout_curve_metrics", "run_id, roc_auc"),
    "average_precision_by_run": ("holdout_curve_metrics", "run_id, average_precision"),
    "mae_by_run": ("holdout_salary_metrics", "run_id, rows, mae"),
    "mse_by_run": ("holdout_salary_metrics", "run_id, mse"),
    "rmse_by_run": ("holdout_salary_metrics", "run_id, rmse"),
    "r2_by_run": ("holdout_salary_metrics", "run_id, r2"),
    "holdout_split": ("salary_holdout_membership", "student_id, split"),
}


@lru_cache(maxsize=None)
def load(name: str) -> str:
    """The SQL of ``name`` with every ``{placeholder}`` inlined."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return _PLACEHOLDER.sub(lambda m: load(m.group(1)), body).strip()


def job_sql(job: str) -> str:
    if job in JOB_SQL:
        return load(JOB_SQL[job])
    source, cols = JOB_PROJECTIONS[job]
    return f"SELECT {cols} FROM ({load(source)})"


def oracle_queries() -> dict[str, str]:
    """SQL of every job that has one."""
    return {job: job_sql(job) for job in [*JOB_SQL, *JOB_PROJECTIONS]}
