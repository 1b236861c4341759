-- Linear-classifier input vectors: standardised numerics in feature-set order, then one-hot.
WITH s AS (SELECT * FROM ({current_student_records})),
st AS (SELECT
  avg(CAST(ssc_percentage AS DOUBLE)) AS m_ssc_percentage, CASE WHEN stddev_pop(ssc_percentage) > 0 THEN stddev_pop(ssc_percentage) ELSE 1.0 END AS s_ssc_percentage,
  avg(CAST(hsc_percentage AS DOUBLE)) AS m_hsc_percentage, CASE WHEN stddev_pop(hsc_percentage) > 0 THEN stddev_pop(hsc_percentage) ELSE 1.0 END AS s_hsc_percentage,
  avg(CAST(degree_percentage AS DOUBLE)) AS m_degree_percentage, CASE WHEN stddev_pop(degree_percentage) > 0 THEN stddev_pop(degree_percentage) ELSE 1.0 END AS s_degree_percentage,
  avg(CAST(cgpa AS DOUBLE)) AS m_cgpa, CASE WHEN stddev_pop(cgpa) > 0 THEN stddev_pop(cgpa) ELSE 1.0 END AS s_cgpa,
  avg(CAST(entrance_exam_score AS DOUBLE)) AS m_entrance_exam_score, CASE WHEN stddev_pop(entrance_exam_score) > 0 THEN stddev_pop(entrance_exam_score) ELSE 1.0 END AS s_entrance_exam_score,
  avg(CAST(technical_skill_score AS DOUBLE)) AS m_technical_skill_score, CASE WHEN stddev_pop(technical_skill_score) > 0 THEN stddev_pop(technical_skill_score) ELSE 1.0 END AS s_technical_skill_score,
  avg(CAST(soft_skill_score AS DOUBLE)) AS m_soft_skill_score, CASE WHEN stddev_pop(soft_skill_score) > 0 THEN stddev_pop(soft_skill_score) ELSE 1.0 END AS s_soft_skill_score,
  avg(CAST(internship_count AS DOUBLE)) AS m_internship_count, CASE WHEN stddev_pop(internship_count) > 0 THEN stddev_pop(internship_count) ELSE 1.0 END AS s_internship_count,
  avg(CAST(live_projects AS DOUBLE)) AS m_live_projects, CASE WHEN stddev_pop(live_projects) > 0 THEN stddev_pop(live_projects) ELSE 1.0 END AS s_live_projects,
  avg(CAST(work_experience_months AS DOUBLE)) AS m_work_experience_months, CASE WHEN stddev_pop(work_experience_months) > 0 THEN stddev_pop(work_experience_months) ELSE 1.0 END AS s_work_experience_months,
  avg(CAST(certifications AS DOUBLE)) AS m_certifications, CASE WHEN stddev_pop(certifications) > 0 THEN stddev_pop(certifications) ELSE 1.0 END AS s_certifications,
  avg(CAST(attendance_percentage AS DOUBLE)) AS m_attendance_percentage, CASE WHEN stddev_pop(attendance_percentage) > 0 THEN stddev_pop(attendance_percentage) ELSE 1.0 END AS s_attendance_percentage,
  avg(CAST(backlogs AS DOUBLE)) AS m_backlogs, CASE WHEN stddev_pop(backlogs) > 0 THEN stddev_pop(backlogs) ELSE 1.0 END AS s_backlogs
  FROM s)
SELECT s.student_id, [
    (CAST(s.ssc_percentage AS DOUBLE) - st.m_ssc_percentage) / st.s_ssc_percentage,
    (CAST(s.hsc_percentage AS DOUBLE) - st.m_hsc_percentage) / st.s_hsc_percentage,
    (CAST(s.degree_percentage AS DOUBLE) - st.m_degree_percentage) / st.s_degree_percentage,
    (CAST(s.cgpa AS DOUBLE) - st.m_cgpa) / st.s_cgpa,
    (CAST(s.entrance_exam_score AS DOUBLE) - st.m_entrance_exam_score) / st.s_entrance_exam_score,
    (CAST(s.technical_skill_score AS DOUBLE) - st.m_technical_skill_score) / st.s_technical_skill_score,
    (CAST(s.soft_skill_score AS DOUBLE) - st.m_soft_skill_score) / st.s_soft_skill_score,
    (CAST(s.internship_count AS DOUBLE) - st.m_internship_count) / st.s_internship_count,
    (CAST(s.live_projects AS DOUBLE) - st.m_live_projects) / st.s_live_projects,
    (CAST(s.certifications AS DOUBLE) - st.m_certifications) / st.s_certifications,
    (CAST(s.work_experience_months AS DOUBLE) - st.m_work_experience_months) / st.s_work_experience_months,
    (CAST(s.attendance_percentage AS DOUBLE) - st.m_attendance_percentage) / st.s_attendance_percentage,
    (CAST(s.backlogs AS DOUBLE) - st.m_backlogs) / st.s_backlogs,
    CASE WHEN s.gender = 'Female' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.gender = 'Male' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.extracurricular_activities = 'No' THEN 1.0 ELSE 0.0 END,
    CASE WHEN s.extracurricular_activities = 'Yes' THEN 1.0 ELSE 0.0 END
  ] AS features, s.placement_status AS label
FROM s, st
