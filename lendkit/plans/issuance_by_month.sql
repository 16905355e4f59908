-- Loans and principal per 30-day issue period.
WITH ul AS (SELECT DISTINCT loan_id, issue_date, total_loan FROM loans)
SELECT CASE WHEN issue_date IS NULL OR issue_date = '-1' THEN 0
            ELSE CAST(floor(date_diff('day', DATE '2007-07-01', CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END) / 30) AS INTEGER)
       END AS issue_month, count(*) AS loans,
       coalesce(sum(CASE WHEN NOT isnan(total_loan) THEN total_loan END), 0.0) AS principal
FROM ul GROUP BY 1
