-- Every valid version of each student and the time of the next one.
WITH v AS (SELECT DISTINCT * FROM ({student_rows}) WHERE {student_row_valid}),
r AS (SELECT *, rank() OVER (PARTITION BY student_id, recorded_at ORDER BY source_file DESC) AS rk FROM v),
t AS (SELECT *, count(*) OVER (PARTITION BY student_id, recorded_at) AS n FROM r WHERE rk = 1),
p AS (
  SELECT *, lead(recorded_at) OVER (PARTITION BY student_id ORDER BY recorded_at NULLS FIRST) AS valid_to
  FROM (SELECT DISTINCT student_id, recorded_at FROM v)
)
SELECT t.* EXCLUDE (rk, n), p.valid_to
FROM t JOIN p ON t.student_id = p.student_id AND t.recorded_at IS NOT DISTINCT FROM p.recorded_at
WHERE n = 1
