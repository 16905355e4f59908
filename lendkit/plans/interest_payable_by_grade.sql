-- Loans, principal and interest payable per grade.
WITH ul AS (SELECT DISTINCT loan_id, class, year_of_loan, monthly_payment, total_loan FROM loans)
SELECT class, count(*) AS loans,
       coalesce(sum(CASE WHEN NOT isnan(total_loan) THEN total_loan END), 0.0) AS principal,
       sum(year_of_loan * monthly_payment * 12 - total_loan) AS total_money
FROM ul GROUP BY class
