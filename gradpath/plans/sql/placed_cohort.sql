-- Placed snapshot students with their stored salary.
SELECT student_id, salary_package_lpa FROM ({current_student_records}) WHERE placement_status = 1
