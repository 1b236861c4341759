-- One typed row per request: earliest delivery, payload parsed into the 15 input fields.
WITH d AS (
  SELECT request_id, any_value(session_id) AS session_id, any_value(mode) AS mode,
    any_value(submitted_at) AS submitted_at, min(received_at) AS received_at, any_value(payload) AS payload
  FROM score_requests GROUP BY request_id
),
p AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', false) AS parsed
  FROM d
),
j AS (SELECT * EXCLUDE (payload), CASE WHEN parsed THEN payload END AS payload FROM p)
SELECT request_id, session_id, mode, submitted_at, received_at, parsed,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.gender') = 'VARCHAR' THEN json_extract_string(payload, '$.gender') END END AS gender,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.ssc_percentage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.ssc_percentage') AS DOUBLE) WHEN json_type(payload, '$.ssc_percentage') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.ssc_percentage'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.ssc_percentage') AS DOUBLE) END END AS ssc_percentage,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.hsc_percentage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.hsc_percentage') AS DOUBLE) WHEN json_type(payload, '$.hsc_percentage') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.hsc_percentage'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.hsc_percentage') AS DOUBLE) END END AS hsc_percentage,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.degree_percentage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.degree_percentage') AS DOUBLE) WHEN json_type(payload, '$.degree_percentage') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.degree_percentage'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.degree_percentage') AS DOUBLE) END END AS degree_percentage,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.cgpa') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.cgpa') AS DOUBLE) WHEN json_type(payload, '$.cgpa') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.cgpa'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.cgpa') AS DOUBLE) END END AS cgpa,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.entrance_exam_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.entrance_exam_score') AS DOUBLE) WHEN json_type(payload, '$.entrance_exam_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.entrance_exam_score'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.entrance_exam_score') AS DOUBLE) END END AS entrance_exam_score,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.technical_skill_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.technical_skill_score') AS DOUBLE) WHEN json_type(payload, '$.technical_skill_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.technical_skill_score'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.technical_skill_score') AS DOUBLE) END END AS technical_skill_score,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.soft_skill_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.soft_skill_score') AS DOUBLE) WHEN json_type(payload, '$.soft_skill_score') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.soft_skill_score'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.soft_skill_score') AS DOUBLE) END END AS soft_skill_score,
  CASE WHEN parsed THEN CASE WHEN (CASE WHEN json_type(payload, '$.internship_count') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.internship_count') AS DOUBLE) WHEN json_type(payload, '$.internship_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.internship_count'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.internship_count') AS DOUBLE) END) = floor(CASE WHEN json_type(payload, '$.internship_count') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.internship_count') AS DOUBLE) WHEN json_type(payload, '$.internship_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.internship_count'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.internship_count') AS DOUBLE) END) THEN CAST(CASE WHEN json_type(payload, '$.internship_count') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.internship_count') AS DOUBLE) WHEN json_type(payload, '$.internship_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.internship_count'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.internship_count') AS DOUBLE) END AS BIGINT) END END AS internship_count,
  CASE WHEN parsed THEN CASE WHEN (CASE WHEN json_type(payload, '$.live_projects') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.live_projects') AS DOUBLE) WHEN json_type(payload, '$.live_projects') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.live_projects'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.live_projects') AS DOUBLE) END) = floor(CASE WHEN json_type(payload, '$.live_projects') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.live_projects') AS DOUBLE) WHEN json_type(payload, '$.live_projects') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.live_projects'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.live_projects') AS DOUBLE) END) THEN CAST(CASE WHEN json_type(payload, '$.live_projects') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.live_projects') AS DOUBLE) WHEN json_type(payload, '$.live_projects') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.live_projects'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.live_projects') AS DOUBLE) END AS BIGINT) END END AS live_projects,
  CASE WHEN parsed THEN CASE WHEN (CASE WHEN json_type(payload, '$.work_experience_months') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.work_experience_months') AS DOUBLE) WHEN json_type(payload, '$.work_experience_months') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.work_experience_months'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.work_experience_months') AS DOUBLE) END) = floor(CASE WHEN json_type(payload, '$.work_experience_months') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.work_experience_months') AS DOUBLE) WHEN json_type(payload, '$.work_experience_months') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.work_experience_months'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.work_experience_months') AS DOUBLE) END) THEN CAST(CASE WHEN json_type(payload, '$.work_experience_months') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.work_experience_months') AS DOUBLE) WHEN json_type(payload, '$.work_experience_months') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.work_experience_months'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.work_experience_months') AS DOUBLE) END AS BIGINT) END END AS work_experience_months,
  CASE WHEN parsed THEN CASE WHEN (CASE WHEN json_type(payload, '$.certifications') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.certifications') AS DOUBLE) WHEN json_type(payload, '$.certifications') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.certifications'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.certifications') AS DOUBLE) END) = floor(CASE WHEN json_type(payload, '$.certifications') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.certifications') AS DOUBLE) WHEN json_type(payload, '$.certifications') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.certifications'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.certifications') AS DOUBLE) END) THEN CAST(CASE WHEN json_type(payload, '$.certifications') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.certifications') AS DOUBLE) WHEN json_type(payload, '$.certifications') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.certifications'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.certifications') AS DOUBLE) END AS BIGINT) END END AS certifications,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.attendance_percentage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.attendance_percentage') AS DOUBLE) WHEN json_type(payload, '$.attendance_percentage') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.attendance_percentage'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.attendance_percentage') AS DOUBLE) END END AS attendance_percentage,
  CASE WHEN parsed THEN CASE WHEN (CASE WHEN json_type(payload, '$.backlogs') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.backlogs') AS DOUBLE) WHEN json_type(payload, '$.backlogs') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.backlogs'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.backlogs') AS DOUBLE) END) = floor(CASE WHEN json_type(payload, '$.backlogs') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.backlogs') AS DOUBLE) WHEN json_type(payload, '$.backlogs') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.backlogs'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.backlogs') AS DOUBLE) END) THEN CAST(CASE WHEN json_type(payload, '$.backlogs') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'HUGEINT', 'UHUGEINT') THEN CAST(json_extract(payload, '$.backlogs') AS DOUBLE) WHEN json_type(payload, '$.backlogs') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.backlogs'), '-?[0-9]+(\.[0-9]+)?') THEN CAST(json_extract_string(payload, '$.backlogs') AS DOUBLE) END AS BIGINT) END END AS backlogs,
  CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.extracurricular_activities') = 'VARCHAR' THEN json_extract_string(payload, '$.extracurricular_activities') END END AS extracurricular_activities
FROM j
