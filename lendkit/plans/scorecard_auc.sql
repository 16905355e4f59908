-- Exact ROC area per scorecard, ties counting one half.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), v AS (SELECT scorecard, score, defaulted = 1 AS pos FROM s WHERE score IS NOT NULL AND NOT isnan(score) AND defaulted IS NOT NULL),
g AS (SELECT scorecard, score, count_if(pos) AS p, count_if(NOT pos) AS n FROM v GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY scorecard ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM g),
a AS (SELECT scorecard, sum(p) AS sp, sum(n) AS sn, sum(p * (nb + n / 2.0)) AS u FROM c GROUP BY scorecard)
SELECT cards.scorecard, CAST(coalesce(a.sp, 0) AS BIGINT) AS positives, CAST(coalesce(a.sn, 0) AS BIGINT) AS negatives,
       CASE WHEN coalesce(a.sp, 0) = 0 OR coalesce(a.sn, 0) = 0 THEN NULL ELSE a.u / (CAST(a.sp AS DOUBLE) * a.sn) END AS auc
FROM (SELECT DISTINCT scorecard FROM s) cards LEFT JOIN a ON cards.scorecard = a.scorecard
