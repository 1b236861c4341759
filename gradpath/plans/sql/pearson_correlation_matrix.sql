-- Pearson correlation of every ordered pair of the 13 numeric inputs and both targets,
-- over rows where both are non-null; NULL for constant columns or fewer than two rows.
WITH s AS (SELECT row_number() OVER () AS rid, * FROM ({current_student_records})),
long AS (
  SELECT rid, t.name, t.v FROM s, (VALUES
    ('ssc_percentage', CAST(ssc_percentage AS DOUBLE)),
    ('hsc_percentage', CAST(hsc_percentage AS DOUBLE)),
    ('degree_percentage', CAST(degree_percentage AS DOUBLE)),
    ('cgpa', CAST(cgpa AS DOUBLE)),
    ('entrance_exam_score', CAST(entrance_exam_score AS DOUBLE)),
    ('technical_skill_score', CAST(technical_skill_score AS DOUBLE)),
    ('soft_skill_score', CAST(soft_skill_score AS DOUBLE)),
    ('internship_count', CAST(internship_count AS DOUBLE)),
    ('live_projects', CAST(live_projects AS DOUBLE)),
    ('work_experience_months', CAST(work_experience_months AS DOUBLE)),
    ('certifications', CAST(certifications AS DOUBLE)),
    ('attendance_percentage', CAST(attendance_percentage AS DOUBLE)),
    ('backlogs', CAST(backlogs AS DOUBLE)),
    ('placement_status', CAST(placement_status AS DOUBLE)),
    ('salary_package_lpa', CAST(salary_package_lpa AS DOUBLE))
  ) t(name, v)
),
pairs AS (
  SELECT a.name AS col_a, b.name AS col_b, a.v AS x, b.v AS y
  FROM long a JOIN long b USING (rid)
),
stats AS (
  SELECT col_a, col_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
    corr(y, x) AS c,
    stddev_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sx,
    stddev_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS sy
  FROM pairs GROUP BY col_a, col_b
)
SELECT col_a, col_b,
  CASE WHEN n < 2 OR sx = 0 OR sy = 0 OR sx IS NULL OR sy IS NULL THEN NULL
       WHEN col_a = col_b THEN 1.0
       WHEN isnan(c) THEN NULL ELSE c END AS corr
FROM stats
