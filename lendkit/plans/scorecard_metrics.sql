-- Precision, recall, F1 and accuracy of each scorecard's decisions.
WITH s AS (SELECT DISTINCT score_id, loan_id, scorecard, score, decision, defaulted FROM scorecard_results), e AS (SELECT *, decision IS NOT NULL AND defaulted IS NOT NULL AS ok FROM s),
cm AS (SELECT scorecard,
              count_if(ok AND decision = 1 AND defaulted = 1) AS tp,
              count_if(ok AND decision = 1 AND defaulted <> 1) AS fp,
              count_if(ok AND decision <> 1 AND defaulted = 1) AS fn,
              count_if(ok AND decision <> 1 AND defaulted <> 1) AS tn
       FROM e GROUP BY scorecard),
r AS (SELECT scorecard, tp + fp + fn + tn AS rows,
             CASE WHEN tp + fp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
             CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE CAST(tp + tn AS DOUBLE) / (tp + fp + fn + tn) END AS accuracy
      FROM cm)
SELECT scorecard, rows, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f1,
       accuracy
FROM r
