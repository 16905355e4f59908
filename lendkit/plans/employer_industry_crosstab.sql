-- Loan counts per employer type and lower-cased industry.
WITH ul AS (SELECT DISTINCT loan_id, employer_type, industry FROM loans)
SELECT employer_type, lower(industry) AS industry, count(*) AS loans FROM ul GROUP BY 1, 2
