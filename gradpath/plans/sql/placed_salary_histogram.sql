-- 30 equal-width bins of placed salaries between the smallest and largest; empty bins kept.
WITH x AS (SELECT salary_package_lpa AS x FROM ({current_student_records})
           WHERE placement_status = 1 AND salary_package_lpa IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w, count(*) AS n FROM x),
binned AS (
  SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(29, CAST(floor((x.x - b.lo) / b.w) AS INTEGER)) END AS bin
  FROM x, b
),
counts AS (SELECT bin, count(*) AS rows FROM binned GROUP BY bin),
frame AS (
  SELECT CAST(i AS INTEGER) AS bin, b.lo, b.w FROM b, range(0, 30) t(i) WHERE b.n > 0 AND b.w > 0
  UNION ALL
  SELECT 0 AS bin, b.lo, b.w FROM b WHERE b.n > 0 AND b.w = 0
)
SELECT frame.bin, frame.lo + frame.bin * frame.w AS lower, frame.lo + (frame.bin + 1) * frame.w AS upper,
  coalesce(counts.rows, 0) AS rows
FROM frame LEFT JOIN counts USING (bin)
