-- Snapshot students ranked within their placement class in split-hash order.
SELECT student_id, placement_status,
  row_number() OVER (PARTITION BY placement_status
    ORDER BY md5('holdout:42:' || CAST(student_id AS VARCHAR)), student_id) - 1 AS rk
FROM ({current_student_records})
