"""Student exports as CSV files: columns by header, and fields that can't be read."""

from __future__ import annotations

import datetime as dt

from gradpath.plans.exports import ingest_csv_exports, unreadable_records
from gradpath.sources.csv_exports import read_student_exports
from gradpath.sources.schema import FALLBACK_PROFILE, INPUT_COLUMNS

# Made-up student records, some of them broken on purpose.
COLUMNS = ["student_id", *INPUT_COLUMNS, "placement_status", "salary_package_lpa", "recorded_at"]


def _row(student: int, **changes: str) -> dict[str, str]:
    values = {name: str(FALLBACK_PROFILE[name]) for name in INPUT_COLUMNS}
    return {**values, "student_id": str(student), "placement_status": "1", "salary_package_lpa": "8.25",
            "recorded_at": "2025-03-01T10:00:00.123456Z"} | changes


def _write(path, columns: list[str], rows: list[dict[str, str]]) -> None:
    lines = [",".join(columns), *(",".join(row.get(name, "") for name in columns) for row in rows)]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_columns_are_found_by_name(spark, tmp_path):
    broken = _row(3, salary_package_lpa="eight")
    _write(tmp_path / "a.csv", COLUMNS, [_row(1), _row(2, cgpa="NaN"), broken, broken, _row(4, salary_package_lpa="")])
    _write(tmp_path / "b.csv", ["note", *COLUMNS[::-1]], [_row(1, cgpa="7.125", note="extra"), _row(5, gender=" Male")])
    with (tmp_path / "b.csv").open("a") as file:
        file.write("too,few\n")
    (tmp_path / "notes.txt").write_text("not an export")

    exports = read_student_exports(spark, str(tmp_path))
    found = {(row.source_file, row.student_id): row for row in exports.collect()}
    assert found["b.csv", 1].cgpa == 7.125 and found["a.csv", 2].cgpa is None and not found["a.csv", 2].unreadable
    assert found["a.csv", 3].unreadable == ["salary_package_lpa"] and found["b.csv", 5].gender == " Male"
    assert found["a.csv", 1].recorded_at == dt.datetime(2025, 3, 1, 10, 0, 0, 123456)

    clean = {row.student_id: row for row in ingest_csv_exports(spark, str(tmp_path)).collect()}
    assert set(clean) == {1, 4}  # the greater file name wins for 1
    assert clean[1].cgpa == 7.125 and clean[4].salary_package_lpa is None
    exports.write.parquet(str(tmp_path / "parsed"))
    exports = spark.read.parquet(str(tmp_path / "parsed"))
    reasons = {row.student_id: row for row in unreadable_records(exports).collect()}
    assert (reasons[3].reasons, reasons[3].copies) == (["salary_package_lpa"], 2)
    assert "row" in reasons[None].reasons


def test_folder_without_exports(spark, tmp_path):
    assert ingest_csv_exports(spark, str(tmp_path)).count() == 0
