-- Test rows per class: floor shares of ceil(n/5), leftovers by largest remainder, ties to smaller label.
WITH c AS (SELECT placement_status, count(*) AS n_c FROM ({current_student_records}) GROUP BY 1),
t AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS k FROM c),
s AS (SELECT c.placement_status, c.n_c, t.n, t.k, (t.k * c.n_c) // t.n AS base, (t.k * c.n_c) % t.n AS rem
      FROM c, t),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, placement_status ASC) AS ord,
        k - sum(base) OVER () AS leftover FROM s)
SELECT placement_status, base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS quota FROM o
