-- Parsed requests with every missing field taken from the snapshot's default profile.
WITH c AS (SELECT * FROM ({conformed_requests}) WHERE parsed),
d AS (SELECT * FROM ({default_student_profile}))
SELECT c.request_id,
  coalesce(c.gender, d.gender) AS gender,
  coalesce(c.ssc_percentage, d.ssc_percentage) AS ssc_percentage,
  coalesce(c.hsc_percentage, d.hsc_percentage) AS hsc_percentage,
  coalesce(c.degree_percentage, d.degree_percentage) AS degree_percentage,
  coalesce(c.cgpa, d.cgpa) AS cgpa,
  coalesce(c.entrance_exam_score, d.entrance_exam_score) AS entrance_exam_score,
  coalesce(c.technical_skill_score, d.technical_skill_score) AS technical_skill_score,
  coalesce(c.soft_skill_score, d.soft_skill_score) AS soft_skill_score,
  coalesce(c.internship_count, d.internship_count) AS internship_count,
  coalesce(c.live_projects, d.live_projects) AS live_projects,
  coalesce(c.work_experience_months, d.work_experience_months) AS work_experience_months,
  coalesce(c.certifications, d.certifications) AS certifications,
  coalesce(c.attendance_percentage, d.attendance_percentage) AS attendance_percentage,
  coalesce(c.backlogs, d.backlogs) AS backlogs,
  coalesce(c.extracurricular_activities, d.extracurricular_activities) AS extracurricular_activities,
  list_filter([
    CASE WHEN c.attendance_percentage IS NULL THEN 'attendance_percentage' END,
    CASE WHEN c.backlogs IS NULL THEN 'backlogs' END,
    CASE WHEN c.certifications IS NULL THEN 'certifications' END,
    CASE WHEN c.cgpa IS NULL THEN 'cgpa' END,
    CASE WHEN c.degree_percentage IS NULL THEN 'degree_percentage' END,
    CASE WHEN c.entrance_exam_score IS NULL THEN 'entrance_exam_score' END,
    CASE WHEN c.extracurricular_activities IS NULL THEN 'extracurricular_activities' END,
    CASE WHEN c.gender IS NULL THEN 'gender' END,
    CASE WHEN c.hsc_percentage IS NULL THEN 'hsc_percentage' END,
    CASE WHEN c.internship_count IS NULL THEN 'internship_count' END,
    CASE WHEN c.live_projects IS NULL THEN 'live_projects' END,
    CASE WHEN c.soft_skill_score IS NULL THEN 'soft_skill_score' END,
    CASE WHEN c.ssc_percentage IS NULL THEN 'ssc_percentage' END,
    CASE WHEN c.technical_skill_score IS NULL THEN 'technical_skill_score' END,
    CASE WHEN c.work_experience_months IS NULL THEN 'work_experience_months' END
  ], lambda x: x IS NOT NULL) AS filled
FROM c, d
