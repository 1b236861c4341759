-- Best grid candidate per run: highest mean score, smallest candidate on ties.
WITH m AS (SELECT * FROM ({candidate_mean_scores}) WHERE stage = 'grid'),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_score DESC, candidate ASC) AS rk,
        count(*) OVER (PARTITION BY run_id) AS candidates
      FROM m)
SELECT run_id, candidate, params, mean_score, candidates FROM r WHERE rk = 1 AND mean_score IS NOT NULL
