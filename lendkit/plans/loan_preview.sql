-- The ten stored rows with the smallest loan numbers.
SELECT loan_id, user_id, total_loan, class, industry, is_default FROM loans ORDER BY loan_id LIMIT 10
