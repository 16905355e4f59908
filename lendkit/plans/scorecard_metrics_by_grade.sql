-- Confusion counts, precision and recall per scorecard and loan grade.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), e AS (SELECT * FROM s WHERE decision IS NOT NULL AND defaulted IS NOT NULL),
ul AS (SELECT DISTINCT loan_id, class FROM loans),
j AS (SELECT e.*, ul.class FROM e JOIN ul ON e.loan_id = ul.loan_id),
cm AS (SELECT scorecard, class,
              count_if(decision = 1 AND defaulted = 1) AS tp, count_if(decision = 1 AND defaulted <> 1) AS fp,
              count_if(decision <> 1 AND defaulted = 1) AS fn, count_if(decision <> 1 AND defaulted <> 1) AS tn
       FROM j GROUP BY scorecard, class)
SELECT scorecard, class, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
FROM cm
