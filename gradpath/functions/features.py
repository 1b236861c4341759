"""Engineered features as Spark column expressions.

The training formulas feed every model; the serving formulas reproduce the
variant the scoring form computed and are kept only for comparison.  The
operand order of each formula is fixed so doubles come out bit-identical to
the same arithmetic done elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Engineered training features, in the order they are derived.
ENGINEERED_COLUMNS = [
    "improvement_degree",
    "improvement_cgpa",
    "avg_skill",
    "skill_score_total",
    "avg_academic",
    "weighted_score",
    "total_experience",
    "academic_skill",
    "skill_experience",
    "employability_score",
]

# Engineered features of the placement set "with_feature_engineering", in
# feature-set order (skill_score_total only feeds skill_experience).
PLACEMENT_ENGINEERED = [
    "avg_academic",
    "weighted_score",
    "improvement_degree",
    "improvement_cgpa",
    "total_experience",
    "avg_skill",
    "academic_skill",
    "skill_experience",
    "employability_score",
]

# Engineered features of the salary set "selected_fe_features".
SALARY_ENGINEERED = [
    "improvement_degree",
    "improvement_cgpa",
    "avg_skill",
    "academic_skill",
    "skill_experience",
]

SERVING_COLUMNS = [
    "avg_skill",
    "academic_skill",
    "improvement_cgpa",
    "improvement_degree",
    "skill_experience",
]


def training_feature_exprs() -> dict[str, Column]:
    """The ten training-time engineered features."""
    ssc = F.col("ssc_percentage")
    hsc = F.col("hsc_percentage")
    degree = F.col("degree_percentage")
    cgpa = F.col("cgpa")
    tech = F.col("technical_skill_score")
    soft = F.col("soft_skill_score")
    intern = F.col("internship_count")
    projects = F.col("live_projects")
    certs = F.col("certifications")
    work = F.col("work_experience_months")

    avg_skill = (tech + soft) / 2
    skill_total = tech + soft
    avg_academic = (ssc + hsc + degree + cgpa * 10) / 4
    return {
        "improvement_degree": degree - hsc,
        "improvement_cgpa": cgpa * 10 - degree,
        "avg_skill": avg_skill,
        "skill_score_total": skill_total,
        "avg_academic": avg_academic,
        "weighted_score": 0.2 * ssc + 0.2 * hsc + 0.3 * degree + 0.3 * (cgpa * 10),
        "total_experience": intern + projects + certs + work,
        "academic_skill": (avg_academic * avg_skill) / 100,
        "skill_experience": skill_total * (1 + intern + projects),
        "employability_score": 0.35 * tech + 0.25 * soft + 0.15 * intern
        + 0.15 * projects + 0.10 * certs,
    }


def serving_feature_exprs() -> dict[str, Column]:
    """The serving-side variant of five features (three formulas differ)."""
    ssc = F.col("ssc_percentage")
    hsc = F.col("hsc_percentage")
    degree = F.col("degree_percentage")
    cgpa = F.col("cgpa")
    tech = F.col("technical_skill_score")
    soft = F.col("soft_skill_score")
    return {
        "avg_skill": (tech + soft) / 2,
        "academic_skill": (ssc + hsc + degree) / 3,
        "improvement_cgpa": cgpa - degree / 10,
        "improvement_degree": degree - hsc,
        "skill_experience": F.col("internship_count") + F.col("live_projects")
        + F.col("certifications"),
    }


def add_training_features(df: DataFrame) -> DataFrame:
    """Append the ten engineered training features, keeping every column."""
    exprs = training_feature_exprs()
    return df.withColumns({name: exprs[name] for name in ENGINEERED_COLUMNS})


def add_serving_features(df: DataFrame) -> DataFrame:
    """Append the serving-side variant of the five form features."""
    exprs = serving_feature_exprs()
    return df.withColumns({name: exprs[name] for name in SERVING_COLUMNS})
