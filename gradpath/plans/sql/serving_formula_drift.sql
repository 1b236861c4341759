-- Absolute drift of three serving formulas from the training formulas over the snapshot.
WITH s AS (SELECT * FROM ({current_student_records})),
d AS (
  SELECT 'academic_skill' AS feature,
    abs(((ssc_percentage + hsc_percentage + degree_percentage + cgpa * 10) / 4)
        * ((technical_skill_score + soft_skill_score) / 2) / 100
        - (ssc_percentage + hsc_percentage + degree_percentage) / 3) AS diff FROM s
  UNION ALL
  SELECT 'improvement_cgpa', abs((cgpa * 10 - degree_percentage) - (cgpa - degree_percentage / 10)) FROM s
  UNION ALL
  SELECT 'skill_experience',
    abs(CAST((technical_skill_score + soft_skill_score) * (1 + internship_count + live_projects) AS DOUBLE)
        - CAST(internship_count + live_projects + certifications AS DOUBLE)) FROM s
),
f AS (SELECT * FROM (VALUES ('academic_skill'), ('improvement_cgpa'), ('skill_experience')) t(feature))
SELECT f.feature, (SELECT count(*) FROM s) AS students,
  coalesce(count(d.diff) FILTER (WHERE d.diff > 1e-9), 0) AS differing,
  avg(d.diff) AS mean_abs_diff, max(d.diff) AS max_abs_diff
FROM f LEFT JOIN d USING (feature) GROUP BY f.feature
