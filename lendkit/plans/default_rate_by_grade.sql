-- Loans, defaults and default rate per grade.
WITH ul AS (SELECT DISTINCT loan_id, class, is_default FROM loans)
SELECT class, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults, CAST(CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS DOUBLE) / count(*) AS default_rate
FROM ul GROUP BY class
