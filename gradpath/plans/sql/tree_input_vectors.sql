-- Tree-model input vectors: raw numerics in feature-set order, then one-hot.
SELECT s.student_id, [
    CAST(s.ssc_percentage AS DOUBLE),
    CAST(s.hsc_percentage AS DOUBLE),
    CAST(s.degree_percentage AS DOUBLE),
    CAST(s.cgpa AS DOUBLE),
    CAST(s.entrance_exam_score AS DOUBLE),
    CAST(s.technical_skill_score AS DOUBLE),
    CAST(s.soft_skill_score AS DOUBLE),
    CAST(s.internship_count AS DOUBLE),
    CAST(s.live_projects AS DOUBLE),
    CAST(s.certifications AS DOUBLE),
    CAST(s.work_experience_months AS DOUBLE),
    CAST(s.attendance_percentage AS DOUBLE),
    CAST(s.backlogs AS DOUBLE),
    CASE WHEN s.gender = 'Female' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.gender = 'Male' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.extracurricular_activities = 'No' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.extracurricular_activities = 'Yes' THEN 1.0 ELSE 0.0 END
  ] AS features, s.placement_status AS label
FROM ({current_student_records}) s
