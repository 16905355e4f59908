-- ROC points per scorecard at each distinct score.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), v AS (SELECT scorecard, score, defaulted = 1 AS pos FROM s WHERE score IS NOT NULL AND NOT isnan(score) AND defaulted IS NOT NULL),
g AS (SELECT scorecard, score, count_if(pos) AS p, count_if(NOT pos) AS n FROM v GROUP BY 1, 2),
c AS (SELECT *, sum(p) OVER (PARTITION BY scorecard ORDER BY score DESC) AS tp, sum(n) OVER (PARTITION BY scorecard ORDER BY score DESC) AS fp,
             sum(p) OVER (PARTITION BY scorecard) AS tot_p, sum(n) OVER (PARTITION BY scorecard) AS tot_n FROM g)
SELECT scorecard, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN tot_p = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / tot_p END AS tpr,
       CASE WHEN tot_n = 0 THEN NULL ELSE CAST(fp AS DOUBLE) / tot_n END AS fpr
FROM c
