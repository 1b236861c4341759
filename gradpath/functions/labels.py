"""Display labels, salary transforms and salary bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACED = "Placed"
NOT_PLACED = "Not Placed"

# Band names against the placed students' typical salary range.
BELOW_RANGE = "Below Typical Placed Range"
WITHIN_RANGE = "Within Typical Placed Range"
ABOVE_RANGE = "Above Typical Placed Range"
NO_RANGE = "N/A"


def decode_label(code: Column) -> Column:
    """0 -> 'Not Placed', 1 -> 'Placed', other codes as decimal text, null stays null."""
    return (
        F.when(code == 0, F.lit(NOT_PLACED))
        .when(code == 1, F.lit(PLACED))
        .otherwise(code.cast("string"))
    )


def from_log(value: Column) -> Column:
    """Map a log-space salary ``ln(1 + s)`` back to lakh per annum."""
    return F.expm1(value)


def floor_at_zero(value: Column) -> Column:
    """Negative values become 0.0; null stays null (unlike ``greatest``)."""
    return F.when(value < 0, F.lit(0.0)).otherwise(value)


def fixed_band(salary: Column) -> Column:
    """Bands used when no placed-student cohort is available."""
    return (
        F.when(salary < 5, F.lit("Low"))
        .when(salary < 9, F.lit("Medium"))
        .when(salary >= 9, F.lit("High"))
    )


def quartile_band(salary: Column, q25: Column, q75: Column) -> Column:
    """Band a salary against the placed cohort's 25th-75th percentile range."""
    return (
        F.when(q25.isNull() | q75.isNull(), F.lit(NO_RANGE))
        .when(salary < q25, F.lit(BELOW_RANGE))
        .when(salary > q75, F.lit(ABOVE_RANGE))
        .otherwise(F.lit(WITHIN_RANGE))
    )
