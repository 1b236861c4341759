-- True when a student row passes every rule.
  COALESCE(gender IN ('Male', 'Female'), false) AND
  COALESCE(ssc_percentage BETWEEN 0 AND 100, false) AND
  COALESCE(hsc_percentage BETWEEN 0 AND 100, false) AND
  COALESCE(degree_percentage BETWEEN 0 AND 100, false) AND
  COALESCE(cgpa BETWEEN 0 AND 10, false) AND
  COALESCE(entrance_exam_score BETWEEN 0 AND 100, false) AND
  COALESCE(technical_skill_score BETWEEN 0 AND 100, false) AND
  COALESCE(soft_skill_score BETWEEN 0 AND 100, false) AND
  COALESCE(internship_count BETWEEN 0 AND 50, false) AND
  COALESCE(live_projects BETWEEN 0 AND 50, false) AND
  COALESCE(work_experience_months BETWEEN 0 AND 240, false) AND
  COALESCE(certifications BETWEEN 0 AND 50, false) AND
  COALESCE(attendance_percentage BETWEEN 0 AND 100, false) AND
  COALESCE(backlogs BETWEEN 0 AND 50, false) AND
  COALESCE(extracurricular_activities IN ('Yes', 'No'), false) AND
  COALESCE(placement_status IN (0, 1), false) AND
  COALESCE((salary_package_lpa IS NULL OR salary_package_lpa >= 0), false)
