-- One-row dashboard of loan counts under fixed conditions.
WITH ul AS (SELECT DISTINCT loan_id, is_default, year_of_loan, total_loan, work_year, issue_date FROM loans)
SELECT count(*) AS loans,
       count_if(is_default = 1) AS defaults,
       count_if(year_of_loan = 5) AS five_year,
       count_if(total_loan >= 40000) AS over_limit,
       count_if(work_year IS NULL OR work_year = '') AS missing_work_year,
       count_if(issue_date IS NULL OR issue_date = '') AS missing_issue_date
FROM ul
