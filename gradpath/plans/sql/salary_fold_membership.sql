-- Five folds of the salary training rows, dealt round-robin in fold-hash order.
WITH t AS (SELECT student_id FROM ({salary_holdout_membership}) WHERE split = 'train')
SELECT student_id,
  CAST((row_number() OVER (ORDER BY md5('fold:42:' || CAST(student_id AS VARCHAR)), student_id) - 1) % 5 + 1
       AS INTEGER) AS fold
FROM t
