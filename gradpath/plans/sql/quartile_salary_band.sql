-- Band of every predicted salary against the placed cohort's 25th-75th percentile range.
WITH q AS (SELECT q25, q75 FROM ({placed_salary_quartiles}))
SELECT run_id, student_id, salary_pred, q.q25, q.q75,
  CASE WHEN q.q25 IS NULL OR q.q75 IS NULL THEN 'N/A'
       WHEN salary_pred < q.q25 THEN 'Below Typical Placed Range'
       WHEN salary_pred > q.q75 THEN 'Above Typical Placed Range'
       ELSE 'Within Typical Placed Range' END AS band
FROM ({salary_back_transform}), q
