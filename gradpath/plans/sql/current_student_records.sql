-- The current clean record per student: newest valid row by (recorded_at, source_file),
-- NULL recorded_at oldest; students whose newest version has two different rows are left out.
WITH d AS (SELECT DISTINCT * FROM ({student_rows})),
v AS (SELECT * FROM d WHERE {student_row_valid}),
r AS (
  SELECT *, dense_rank() OVER (
    PARTITION BY student_id
    ORDER BY (recorded_at IS NOT NULL) DESC, recorded_at DESC, source_file DESC) AS rk
  FROM v
),
t AS (SELECT * FROM r WHERE rk = 1),
single AS (SELECT student_id FROM t GROUP BY student_id HAVING count(*) = 1)
SELECT t.* EXCLUDE (rk) FROM t JOIN single USING (student_id)
