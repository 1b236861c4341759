"""Column lists, types and valid ranges of the student data model.

These names and orders define the model inputs, so they must stay exactly as
the training code expects them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 input fields of a student record, in form order.
INPUT_COLUMNS = [
    "gender",
    "ssc_percentage",
    "hsc_percentage",
    "degree_percentage",
    "cgpa",
    "entrance_exam_score",
    "technical_skill_score",
    "soft_skill_score",
    "internship_count",
    "live_projects",
    "work_experience_months",
    "certifications",
    "attendance_percentage",
    "backlogs",
    "extracurricular_activities",
]

CATEGORICAL_COLUMNS = ["gender", "extracurricular_activities"]

# Whole-number inputs (stored as bigint).
COUNT_COLUMNS = [
    "internship_count",
    "live_projects",
    "work_experience_months",
    "certifications",
    "backlogs",
]

# The 13 numeric inputs in table order (salary feature sets use this order).
NUMERIC_COLUMNS = [c for c in INPUT_COLUMNS if c not in CATEGORICAL_COLUMNS]

# The 13 numeric inputs in the order of the placement feature sets
# (certifications comes before work_experience_months there).
PLACEMENT_NUMERIC_COLUMNS = [
    "ssc_percentage",
    "hsc_percentage",
    "degree_percentage",
    "cgpa",
    "entrance_exam_score",
    "technical_skill_score",
    "soft_skill_score",
    "internship_count",
    "live_projects",
    "certifications",
    "work_experience_months",
    "attendance_percentage",
    "backlogs",
]

LABEL = "placement_status"
SALARY = "salary_package_lpa"

# Inclusive valid ranges of the numeric inputs.
RANGES = {
    "ssc_percentage": (0.0, 100.0),
    "hsc_percentage": (0.0, 100.0),
    "degree_percentage": (0.0, 100.0),
    "cgpa": (0.0, 10.0),
    "entrance_exam_score": (0.0, 100.0),
    "technical_skill_score": (0.0, 100.0),
    "soft_skill_score": (0.0, 100.0),
    "internship_count": (0, 50),
    "live_projects": (0, 50),
    "work_experience_months": (0, 240),
    "certifications": (0, 50),
    "attendance_percentage": (0.0, 100.0),
    "backlogs": (0, 50),
}

# Allowed category values, matched exactly (no trimming or case folding).
CATEGORIES = {
    "gender": ["Male", "Female"],
    "extracurricular_activities": ["Yes", "No"],
}

# Profile used when no student data is available, in INPUT_COLUMNS order.
FALLBACK_PROFILE = {
    "gender": "Male",
    "ssc_percentage": 70.0,
    "hsc_percentage": 72.0,
    "degree_percentage": 75.0,
    "cgpa": 7.5,
    "entrance_exam_score": 68.0,
    "technical_skill_score": 72.0,
    "soft_skill_score": 70.0,
    "internship_count": 1,
    "live_projects": 1,
    "work_experience_months": 6,
    "certifications": 1,
    "attendance_percentage": 85.0,
    "backlogs": 0,
    "extracurricular_activities": "Yes",
}


def input_type(name: str) -> T.DataType:
    """Spark type of one of the 15 input fields."""
    if name in CATEGORICAL_COLUMNS:
        return T.StringType()
    if name in COUNT_COLUMNS:
        return T.LongType()
    return T.DoubleType()


STUDENTS_SCHEMA = T.StructType(
    [T.StructField("student_id", T.LongType())]
    + [T.StructField(c, input_type(c)) for c in INPUT_COLUMNS]
    + [
        T.StructField(LABEL, T.IntegerType()),
        T.StructField(SALARY, T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

STUDENT_COLUMNS = [f.name for f in STUDENTS_SCHEMA.fields]

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

CLASS_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

SALARY_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("student_id", T.LongType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("label_log", T.DoubleType()),
        T.StructField("prediction_log", T.DoubleType()),
    ]
)

CV_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("candidate", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
    ]
)

TRACKING_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("training_job_id", T.LongType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("artifact_uri", T.StringType()),
    ]
)

RUN_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

RUN_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "students": STUDENTS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "class_predictions": CLASS_PREDICTIONS_SCHEMA,
    "salary_predictions": SALARY_PREDICTIONS_SCHEMA,
    "cv_scores": CV_SCORES_SCHEMA,
    "tracking_runs": TRACKING_RUNS_SCHEMA,
    "run_params": RUN_PARAMS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
}
