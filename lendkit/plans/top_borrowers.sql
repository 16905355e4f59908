-- The twenty borrowers with the most loans.
WITH ul AS (SELECT DISTINCT loan_id, user_id, total_loan, is_default FROM loans),
u AS (SELECT user_id, count(*) AS loans, coalesce(sum(CASE WHEN NOT isnan(total_loan) THEN total_loan END), 0.0) AS principal,
             CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults FROM ul GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, user_id ASC) AS INTEGER) AS rank, user_id, loans, principal, defaults
FROM u ORDER BY loans DESC, user_id ASC LIMIT 20
