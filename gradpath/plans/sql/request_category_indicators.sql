-- Indicators of every request's categories against the snapshot's sorted category levels.
WITH s AS (SELECT * FROM ({current_student_records})),
levels AS (
  SELECT DISTINCT 'gender' AS "column", gender AS category FROM s WHERE gender IS NOT NULL
  UNION
  SELECT DISTINCT 'extracurricular_activities', extracurricular_activities FROM s
  WHERE extracurricular_activities IS NOT NULL
),
c AS (SELECT * FROM ({conformed_requests})),
v AS (
  SELECT request_id, 'gender' AS "column", gender AS value FROM c
  UNION ALL
  SELECT request_id, 'extracurricular_activities', extracurricular_activities FROM c
)
SELECT v.request_id, v."column", l.category,
  CAST(coalesce(v.value = l.category, false) AS INTEGER) AS indicator
FROM v JOIN levels l USING ("column")
