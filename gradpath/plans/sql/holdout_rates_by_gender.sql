-- Holdout rates of every placement run for each gender in the current student records.
SELECT p.run_id, coalesce(s.gender, 'Unknown') AS gender, count(*) AS rows,
  count(*) FILTER (WHERE label = 1) / CAST(count(*) AS DOUBLE) AS placed_rate,
  count(*) FILTER (WHERE prediction = 1) / CAST(count(*) AS DOUBLE) AS predicted_rate,
  count(*) FILTER (WHERE label = 1 AND prediction = 1)
    / nullif(CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE), 0) AS recall,
  count(*) FILTER (WHERE label = 0 AND prediction = 1)
    / nullif(CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE), 0) AS false_positive_rate
FROM ({holdout_class_rows}) p
LEFT JOIN (SELECT student_id, gender FROM ({current_student_records})) s USING (student_id)
GROUP BY ALL
