-- The ten engineered training features per snapshot student.
SELECT student_id,
  degree_percentage - hsc_percentage AS improvement_degree,
  cgpa * 10 - degree_percentage AS improvement_cgpa,
  (technical_skill_score + soft_skill_score) / 2 AS avg_skill,
  technical_skill_score + soft_skill_score AS skill_score_total,
  (ssc_percentage + hsc_percentage + degree_percentage + cgpa * 10) / 4 AS avg_academic,
  0.2::DOUBLE * ssc_percentage + 0.2::DOUBLE * hsc_percentage + 0.3::DOUBLE * degree_percentage
    + 0.3::DOUBLE * (cgpa * 10) AS weighted_score,
  internship_count + live_projects + certifications + work_experience_months AS total_experience,
  ((ssc_percentage + hsc_percentage + degree_percentage + cgpa * 10) / 4)
    * ((technical_skill_score + soft_skill_score) / 2) / 100 AS academic_skill,
  (technical_skill_score + soft_skill_score) * (1 + internship_count + live_projects) AS skill_experience,
  0.35::DOUBLE * technical_skill_score + 0.25::DOUBLE * soft_skill_score
    + 0.15::DOUBLE * internship_count + 0.15::DOUBLE * live_projects
    + 0.10::DOUBLE * certifications AS employability_score
FROM ({current_student_records})
