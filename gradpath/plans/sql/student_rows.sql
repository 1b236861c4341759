-- Raw student exports with NaN read as NULL.
SELECT
  student_id,
  gender,
  CASE WHEN isnan(ssc_percentage) THEN NULL ELSE ssc_percentage END AS ssc_percentage,
  CASE WHEN isnan(hsc_percentage) THEN NULL ELSE hsc_percentage END AS hsc_percentage,
  CASE WHEN isnan(degree_percentage) THEN NULL ELSE degree_percentage END AS degree_percentage,
  CASE WHEN isnan(cgpa) THEN NULL ELSE cgpa END AS cgpa,
  CASE WHEN isnan(entrance_exam_score) THEN NULL ELSE entrance_exam_score END AS entrance_exam_score,
  CASE WHEN isnan(technical_skill_score) THEN NULL ELSE technical_skill_score END AS technical_skill_score,
  CASE WHEN isnan(soft_skill_score) THEN NULL ELSE soft_skill_score END AS soft_skill_score,
  internship_count,
  live_projects,
  work_experience_months,
  certifications,
  CASE WHEN isnan(attendance_percentage) THEN NULL ELSE attendance_percentage END AS attendance_percentage,
  backlogs,
  extracurricular_activities,
  placement_status,
  CASE WHEN isnan(salary_package_lpa) THEN NULL ELSE salary_package_lpa END AS salary_package_lpa,
  recorded_at,
  source_file
FROM students
