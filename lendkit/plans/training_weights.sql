-- Per loan, the 0.7 / 0.3 training weight.
WITH ul AS (SELECT DISTINCT loan_id, is_default FROM loans)
SELECT loan_id, is_default, CAST(CASE WHEN is_default = 1 THEN 0.7 ELSE 0.3 END AS DOUBLE) AS weight FROM ul
