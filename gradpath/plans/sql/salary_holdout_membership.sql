-- Unstratified 80/20 split of the positive-salary cohort: the first ceil(n/5) rows in hash order are test.
WITH c AS (SELECT * FROM ({positive_salary_cohort})),
r AS (SELECT student_id, label_log,
        row_number() OVER (ORDER BY md5('holdout:42:' || CAST(student_id AS VARCHAR)), student_id) - 1 AS rk,
        count(*) OVER () AS n FROM c)
SELECT student_id, label_log, CASE WHEN rk < (n + 4) // 5 THEN 'test' ELSE 'train' END AS split FROM r
