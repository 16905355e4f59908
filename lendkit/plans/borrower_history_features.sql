WITH book AS (SELECT DISTINCT loan_id, user_id, issue_date, year_of_loan, total_loan, is_default FROM loans),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END AS day
    FROM book
),
terms AS (
    SELECT *, CASE WHEN year_of_loan BETWEEN 1 AND 50 THEN CAST(day + to_years(year_of_loan) AS DATE) END AS ends FROM dated
)
SELECT l.loan_id, l.user_id,
       CASE WHEN l.day IS NOT NULL THEN count(e.loan_id) END,
       l.day - max(e.day),
       CASE WHEN l.day IS NOT NULL THEN count(e.loan_id) FILTER (e.ends IS NULL OR e.ends > l.day) END,
       CASE WHEN l.day IS NOT NULL
            THEN coalesce(sum(e.total_loan) FILTER ((e.ends IS NULL OR e.ends > l.day) AND isfinite(e.total_loan)), 0) END,
       CASE WHEN l.day IS NOT NULL THEN count(e.loan_id) FILTER (e.ends <= l.day AND e.is_default = 1) END
FROM terms l LEFT JOIN terms e ON e.user_id = l.user_id AND e.day < l.day
GROUP BY l.loan_id, l.user_id, l.day
