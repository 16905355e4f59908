-- Loans and total interest payable per borrower.
WITH ul AS (SELECT DISTINCT loan_id, user_id, year_of_loan, monthly_payment, total_loan FROM loans)
SELECT user_id, count(*) AS loans, sum(year_of_loan * monthly_payment * 12 - total_loan) AS total_money
FROM ul GROUP BY user_id
