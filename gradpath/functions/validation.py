"""Row-level validation rules as column expressions.

Each rule yields the name of the field when it fails, so a whole row's
violations become one sorted array with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradpath.sources.schema import CATEGORIES, INPUT_COLUMNS, LABEL, RANGES, SALARY


def field_ok(name: str) -> Column:
    """True when input field ``name`` is present and within its rule."""
    col = F.col(name)
    if name in CATEGORIES:
        return col.isNotNull() & col.isin(*CATEGORIES[name])
    lo, hi = RANGES[name]
    return col.isNotNull() & col.between(lo, hi)


def label_ok() -> Column:
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(0, 1)


def salary_ok() -> Column:
    return F.col(SALARY).isNull() | (F.col(SALARY) >= 0)


def violations(names: list[str]) -> Column:
    """Sorted names of the fields in ``names`` whose rule fails."""
    flags = []
    for name in sorted(names):
        if name == LABEL:
            ok = label_ok()
        elif name == SALARY:
            ok = salary_ok()
        else:
            ok = field_ok(name)
        flags.append(F.when(~ok, F.lit(name)))
    return F.array_compact(F.array(*flags))


def input_violations() -> Column:
    """Failed rules among the 15 input fields, sorted by name."""
    return violations(INPUT_COLUMNS)


def record_violations() -> Column:
    """Failed rules of a full student record: inputs, label and salary."""
    return violations(INPUT_COLUMNS + [LABEL, SALARY])


def record_valid() -> Column:
    """True when a student record passes every rule."""
    ok = label_ok() & salary_ok()
    for name in INPUT_COLUMNS:
        ok = ok & field_ok(name)
    return ok
