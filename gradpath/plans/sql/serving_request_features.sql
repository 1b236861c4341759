-- Serving-side variant of five engineered features over the filled requests.
SELECT request_id,
  (technical_skill_score + soft_skill_score) / 2 AS avg_skill,
  (ssc_percentage + hsc_percentage + degree_percentage) / 3 AS academic_skill,
  cgpa - degree_percentage / 10 AS improvement_cgpa,
  degree_percentage - hsc_percentage AS improvement_degree,
  internship_count + live_projects + certifications AS skill_experience
FROM ({filled_requests})
