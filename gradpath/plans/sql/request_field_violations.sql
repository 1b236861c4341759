-- Sorted names of the input fields of a request that are null or out of rule.
list_filter([
    CASE WHEN NOT COALESCE(attendance_percentage BETWEEN 0 AND 100, false) THEN 'attendance_percentage' END,
    CASE WHEN NOT COALESCE(backlogs BETWEEN 0 AND 50, false) THEN 'backlogs' END,
    CASE WHEN NOT COALESCE(certifications BETWEEN 0 AND 50, false) THEN 'certifications' END,
    CASE WHEN NOT COALESCE(cgpa BETWEEN 0 AND 10, false) THEN 'cgpa' END,
    CASE WHEN NOT COALESCE(degree_percentage BETWEEN 0 AND 100, false) THEN 'degree_percentage' END,
    CASE WHEN NOT COALESCE(entrance_exam_score BETWEEN 0 AND 100, false) THEN 'entrance_exam_score' END,
    CASE WHEN NOT COALESCE(extracurricular_activities IN ('Yes', 'No'), false) THEN 'extracurricular_activities' END,
    CASE WHEN NOT COALESCE(gender IN ('Male', 'Female'), false) THEN 'gender' END,
    CASE WHEN NOT COALESCE(hsc_percentage BETWEEN 0 AND 100, false) THEN 'hsc_percentage' END,
    CASE WHEN NOT COALESCE(internship_count BETWEEN 0 AND 50, false) THEN 'internship_count' END,
    CASE WHEN NOT COALESCE(live_projects BETWEEN 0 AND 50, false) THEN 'live_projects' END,
    CASE WHEN NOT COALESCE(soft_skill_score BETWEEN 0 AND 100, false) THEN 'soft_skill_score' END,
    CASE WHEN NOT COALESCE(ssc_percentage BETWEEN 0 AND 100, false) THEN 'ssc_percentage' END,
    CASE WHEN NOT COALESCE(technical_skill_score BETWEEN 0 AND 100, false) THEN 'technical_skill_score' END,
    CASE WHEN NOT COALESCE(work_experience_months BETWEEN 0 AND 240, false) THEN 'work_experience_months' END
  ], lambda x: x IS NOT NULL)
