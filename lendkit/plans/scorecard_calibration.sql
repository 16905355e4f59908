-- Mean score and default rate in ten score bins per scorecard.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), v AS (SELECT scorecard, score, defaulted FROM s
                      WHERE score IS NOT NULL AND NOT isnan(score) AND defaulted IS NOT NULL AND score >= 0 AND score <= 1)
SELECT scorecard, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
       avg(CASE WHEN defaulted = 1 THEN 1.0 ELSE 0.0 END) AS default_rate
FROM v GROUP BY 1, 2
