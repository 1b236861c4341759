-- Counted (cgpa, technical skill, outcome) points of the snapshot.
SELECT cgpa, technical_skill_score,
  CASE WHEN placement_status = 1 THEN 'Placed' ELSE 'Not Placed' END AS placement_label,
  count(*) AS points
FROM ({current_student_records}) WHERE placement_status IN (0, 1) GROUP BY ALL
