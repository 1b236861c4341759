-- Modes of the two categories (ties to the smallest) and exact medians of the 13 numbers.
WITH s AS (SELECT * FROM ({current_student_records})),
g AS (SELECT gender AS v, count(*) AS n FROM s GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1),
e AS (SELECT extracurricular_activities AS v, count(*) AS n FROM s GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1),
m AS (
  SELECT count(*) AS n,
    quantile_cont(ssc_percentage, 0.5) AS ssc_percentage,
    quantile_cont(hsc_percentage, 0.5) AS hsc_percentage,
    quantile_cont(degree_percentage, 0.5) AS degree_percentage,
    quantile_cont(cgpa, 0.5) AS cgpa,
    quantile_cont(entrance_exam_score, 0.5) AS entrance_exam_score,
    quantile_cont(technical_skill_score, 0.5) AS technical_skill_score,
    quantile_cont(soft_skill_score, 0.5) AS soft_skill_score,
    quantile_cont(CAST(internship_count AS DOUBLE), 0.5) AS internship_count,
    quantile_cont(CAST(live_projects AS DOUBLE), 0.5) AS live_projects,
    quantile_cont(CAST(work_experience_months AS DOUBLE), 0.5) AS work_experience_months,
    quantile_cont(CAST(certifications AS DOUBLE), 0.5) AS certifications,
    quantile_cont(attendance_percentage, 0.5) AS attendance_percentage,
    quantile_cont(CAST(backlogs AS DOUBLE), 0.5) AS backlogs
  FROM s
)
SELECT
  coalesce((SELECT v FROM g), 'Male') AS gender,
  coalesce(m.ssc_percentage, 70.0) AS ssc_percentage,
  coalesce(m.hsc_percentage, 72.0) AS hsc_percentage,
  coalesce(m.degree_percentage, 75.0) AS degree_percentage,
  coalesce(m.cgpa, 7.5) AS cgpa,
  coalesce(m.entrance_exam_score, 68.0) AS entrance_exam_score,
  coalesce(m.technical_skill_score, 72.0) AS technical_skill_score,
  coalesce(m.soft_skill_score, 70.0) AS soft_skill_score,
  coalesce(CAST(trunc(m.internship_count) AS BIGINT), 1) AS internship_count,
  coalesce(CAST(trunc(m.live_projects) AS BIGINT), 1) AS live_projects,
  coalesce(CAST(trunc(m.work_experience_months) AS BIGINT), 6) AS work_experience_months,
  coalesce(CAST(trunc(m.certifications) AS BIGINT), 1) AS certifications,
  coalesce(m.attendance_percentage, 85.0) AS attendance_percentage,
  coalesce(CAST(trunc(m.backlogs) AS BIGINT), 0) AS backlogs,
  coalesce((SELECT v FROM e), 'Yes') AS extracurricular_activities
FROM m
