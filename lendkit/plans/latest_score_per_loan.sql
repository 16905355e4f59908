-- Most recent score of each loan from each scorecard.
SELECT DISTINCT loan_id, scorecard, score_id, score, decision, CAST(scored_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id, scorecard ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM scorecard_results) WHERE rn = 1
