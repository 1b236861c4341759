-- Distinct student rows that break a rule, and the tied newest rows of conflicting students.
WITH d AS (
  SELECT *, count(*) AS copies FROM ({student_rows}) GROUP BY ALL
),
flagged AS (SELECT *, {student_row_reasons} AS reasons FROM d),
v AS (SELECT * FROM flagged WHERE len(reasons) = 0),
r AS (
  SELECT *, dense_rank() OVER (
    PARTITION BY student_id
    ORDER BY (recorded_at IS NOT NULL) DESC, recorded_at DESC, source_file DESC) AS rk
  FROM v
),
t AS (SELECT * FROM r WHERE rk = 1),
conflicted AS (SELECT student_id FROM t GROUP BY student_id HAVING count(*) > 1)
SELECT student_id, source_file, recorded_at, reasons, copies FROM flagged WHERE len(reasons) > 0
UNION ALL
SELECT student_id, source_file, recorded_at, ['conflict'] AS reasons, copies
FROM t JOIN conflicted USING (student_id)
