-- Loans, defaults, default rate and share of the book per region code.
WITH ul AS (SELECT DISTINCT loan_id, region, is_default FROM loans),
r AS (SELECT region, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults FROM ul GROUP BY region)
SELECT region, loans, defaults, CAST(defaults AS DOUBLE) / loans AS default_rate, CAST(loans AS DOUBLE) / sum(loans) OVER () AS share
FROM r
