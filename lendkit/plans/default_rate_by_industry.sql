-- Loans, defaults and default rate per lower-cased industry.
WITH ul AS (SELECT DISTINCT loan_id, industry, is_default FROM loans)
SELECT lower(industry) AS industry, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults, CAST(CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS DOUBLE) / count(*) AS default_rate
FROM ul GROUP BY 1
