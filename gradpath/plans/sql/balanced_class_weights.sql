-- Balanced weight n / (k n_c) of every placement class in the snapshot.
WITH c AS (SELECT placement_status, count(*) AS rows FROM ({current_student_records}) GROUP BY 1)
SELECT placement_status, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * CAST(rows AS DOUBLE))
  AS weight
FROM c
