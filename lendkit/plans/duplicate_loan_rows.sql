-- Loan numbers stored more than once.
SELECT loan_id, count(*) AS copies FROM loans GROUP BY loan_id HAVING count(*) >= 2
