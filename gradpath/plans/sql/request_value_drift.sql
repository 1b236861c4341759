-- Distance between each month's request values and the student snapshot, over all values of both.
WITH q AS (
  SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month,
    * EXCLUDE (request_id, session_id, mode, submitted_at, received_at, parsed)
  FROM ({conformed_requests}) WHERE parsed AND submitted_at IS NOT NULL
),
s AS (
  SELECT * EXCLUDE (student_id, placement_status, salary_package_lpa, recorded_at, source_file)
  FROM ({current_student_records})
),
months AS (SELECT month, count(*) AS requests FROM q GROUP BY month),
r AS (UNPIVOT (SELECT month, CAST(COLUMNS(* EXCLUDE (month)) AS VARCHAR) FROM q)
  ON COLUMNS(* EXCLUDE (month)) INTO NAME field VALUE value),
t AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM s) ON COLUMNS(*) INTO NAME field VALUE value),
fields AS (SELECT DISTINCT field FROM t UNION SELECT DISTINCT field FROM r),
a AS (
  SELECT month, field, value, count(*) AS own, 0 AS known FROM r GROUP BY ALL
  UNION ALL
  SELECT month, field, value, 0, count(*) FROM t, months GROUP BY ALL
),
v AS (
  SELECT month, field, CASE WHEN field IN ('gender', 'extracurricular_activities') THEN value END AS word,
    CASE WHEN field NOT IN ('gender', 'extracurricular_activities') THEN CAST(value AS DOUBLE) END AS number,
    sum(own) AS own, sum(known) AS known
  FROM a GROUP BY ALL
),
w AS (
  SELECT month, field, word, own / sum(own) OVER g AS own_share, known / sum(known) OVER g AS known_share,
    sum(own) OVER o / sum(own) OVER g AS own_up_to, sum(known) OVER o / sum(known) OVER g AS known_up_to
  FROM v WINDOW g AS (PARTITION BY month, field), o AS (PARTITION BY month, field ORDER BY number)
),
d AS (
  SELECT month, field, CASE WHEN field IN ('gender', 'extracurricular_activities')
    THEN sum(abs(own_share - known_share)) / 2 ELSE max(abs(own_up_to - known_up_to)) END AS distance
  FROM w GROUP BY month, field
),
n AS (SELECT month, field, count(*) AS given FROM r GROUP BY month, field)
SELECT month, field, requests, requests - coalesce(given, 0) AS missing, distance
FROM months CROSS JOIN fields LEFT JOIN n USING (month, field) LEFT JOIN d USING (month, field)
