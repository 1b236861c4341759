-- Display label and raw row count of every placement code.
SELECT placement_status,
  CASE WHEN placement_status = 0 THEN 'Not Placed'
       WHEN placement_status = 1 THEN 'Placed'
       ELSE CAST(placement_status AS VARCHAR) END AS placement_label,
  count(*) AS rows
FROM students GROUP BY placement_status
