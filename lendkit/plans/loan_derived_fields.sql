-- Per loan: amount bucket and label, tenure and issue month.
WITH ul AS (SELECT DISTINCT loan_id, total_loan, work_year, issue_date FROM loans),
d AS (SELECT loan_id,
             CASE WHEN total_loan IS NULL OR isnan(total_loan) THEN NULL
                  ELSE CAST(floor(round_even(total_loan, 0) / 1000) * 1000 AS BIGINT) END AS amount_lo,
             CASE WHEN work_year IS NULL OR work_year = '' OR starts_with(work_year, '<') THEN 0
            WHEN split_part(work_year, ' ', 1) = '10+' THEN 10
            WHEN regexp_matches(split_part(work_year, ' ', 1), '^[+-]?[0-9]+$') THEN TRY_CAST(split_part(work_year, ' ', 1) AS INTEGER)
       END AS tenure,
             CASE WHEN issue_date IS NULL OR issue_date = '-1' THEN 0
            ELSE CAST(floor(date_diff('day', DATE '2007-07-01', CASE WHEN regexp_matches(issue_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(issue_date, '%Y-%m-%d') AS DATE) END) / 30) AS INTEGER)
       END AS issue_month
      FROM ul)
SELECT loan_id, amount_lo,
       CASE WHEN amount_lo IS NULL THEN NULL ELSE '(' || CAST(amount_lo AS VARCHAR) || ',' || CAST(amount_lo + 1000 AS VARCHAR) || ')' END AS amount_label,
       tenure, issue_month
FROM d
