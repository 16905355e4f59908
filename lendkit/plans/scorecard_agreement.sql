-- Agreement of each pair of scorecards on the same loans, from each loan's latest score per scorecard.
WITH l AS (
  SELECT loan_id, scorecard, decision, score FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, scorecard ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scorecard_results) WHERE rn = 1),
p AS (
  SELECT a.scorecard AS scorecard_a, b.scorecard AS scorecard_b, a.decision AS da, b.decision AS db,
         CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND NOT isnan(a.score) AND NOT isnan(b.score) THEN a.score END AS sa,
         CASE WHEN a.score IS NOT NULL AND b.score IS NOT NULL AND NOT isnan(a.score) AND NOT isnan(b.score) THEN b.score END AS sb
  FROM l a JOIN l b ON a.loan_id = b.loan_id AND a.scorecard < b.scorecard),
cards AS (SELECT DISTINCT scorecard FROM l),
pairs AS (SELECT a.scorecard AS scorecard_a, b.scorecard AS scorecard_b FROM cards a JOIN cards b ON a.scorecard < b.scorecard),
agg AS (SELECT scorecard_a, scorecard_b,
               count_if(da IS NOT NULL AND db IS NOT NULL) AS loans,
               count_if(da IS NOT NULL AND db IS NOT NULL AND da = db) AS agree,
               corr(sa, sb) AS score_corr
        FROM p GROUP BY 1, 2)
SELECT pairs.scorecard_a, pairs.scorecard_b, coalesce(agg.loans, 0) AS loans, coalesce(agg.agree, 0) AS agree,
       CASE WHEN coalesce(agg.loans, 0) = 0 THEN NULL ELSE CAST(agg.agree AS DOUBLE) / agg.loans END AS agreement,
       agg.score_corr
FROM pairs LEFT JOIN agg ON pairs.scorecard_a = agg.scorecard_a AND pairs.scorecard_b = agg.scorecard_b
