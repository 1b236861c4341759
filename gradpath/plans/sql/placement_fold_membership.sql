-- Five class-balanced folds of the placement training rows; each class continues the
-- round-robin where the previous class's remainder stopped.
WITH t AS (SELECT student_id, placement_status FROM ({stratified_holdout_membership}) WHERE split = 'train'),
c AS (SELECT placement_status, count(*) AS n_c FROM t GROUP BY 1),
s AS (SELECT placement_status, coalesce(sum(n_c % 5) OVER (ORDER BY placement_status
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM c),
r AS (SELECT student_id, placement_status,
        row_number() OVER (PARTITION BY placement_status
          ORDER BY md5('fold:42:' || CAST(student_id AS VARCHAR)), student_id) - 1 AS rk FROM t)
SELECT r.student_id, r.placement_status, CAST((r.rk + s.start) % 5 + 1 AS INTEGER) AS fold
FROM r JOIN s USING (placement_status)
