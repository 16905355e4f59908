-- Confusion counts of each scorecard's decisions.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), e AS (SELECT *, decision IS NOT NULL AND defaulted IS NOT NULL AS ok FROM s)
SELECT scorecard,
       count_if(ok AND decision = 1 AND defaulted = 1) AS tp,
       count_if(ok AND decision = 1 AND defaulted <> 1) AS fp,
       count_if(ok AND decision <> 1 AND defaulted = 1) AS fn,
       count_if(ok AND decision <> 1 AND defaulted <> 1) AS tn
FROM e GROUP BY scorecard
