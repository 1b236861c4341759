-- The salary model's selected_fe_features set and its target, in model order.
SELECT student_id, ssc_percentage, hsc_percentage, degree_percentage, cgpa, entrance_exam_score,
  technical_skill_score, soft_skill_score, internship_count, live_projects, work_experience_months,
  certifications, attendance_percentage, backlogs,
  degree_percentage - hsc_percentage AS improvement_degree,
  cgpa * 10 - degree_percentage AS improvement_cgpa,
  (technical_skill_score + soft_skill_score) / 2 AS avg_skill,
  ((ssc_percentage + hsc_percentage + degree_percentage + cgpa * 10) / 4)
    * ((technical_skill_score + soft_skill_score) / 2) / 100 AS academic_skill,
  CAST((technical_skill_score + soft_skill_score) * (1 + internship_count + live_projects) AS DOUBLE)
    AS skill_experience,
  gender, extracurricular_activities, salary_package_lpa
FROM ({current_student_records})
