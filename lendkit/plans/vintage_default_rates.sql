-- Default rate by issue year and term.
WITH ul AS (SELECT DISTINCT loan_id, issue_date, year_of_loan, is_default FROM loans)
SELECT CAST(year(CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END) AS INTEGER) AS issue_year, year_of_loan, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       CAST(CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS DOUBLE) / count(*) AS default_rate
FROM ul GROUP BY 1, 2
