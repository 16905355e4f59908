-- Loans, defaults and default rate per parsed tenure.
WITH ul AS (SELECT DISTINCT loan_id, work_year, is_default FROM loans)
SELECT CASE WHEN work_year IS NULL OR work_year = '' OR starts_with(work_year, '<') THEN 0
            WHEN split_part(work_year, ' ', 1) = '10+' THEN 10
            WHEN regexp_matches(split_part(work_year, ' ', 1), '^[+-]?[0-9]+$') THEN TRY_CAST(split_part(work_year, ' ', 1) AS INTEGER)
       END AS tenure, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults, CAST(CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS DOUBLE) / count(*) AS default_rate
FROM ul GROUP BY 1
