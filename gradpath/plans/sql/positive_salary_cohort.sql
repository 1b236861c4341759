-- Snapshot students with a salary above zero and the log-space target.
SELECT student_id, placement_status, salary_package_lpa, ln(1 + salary_package_lpa) AS label_log
FROM ({current_student_records}) WHERE salary_package_lpa > 0
