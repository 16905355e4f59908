-- Rows and non-null values of each loans column, as stored.
SELECT 'loan_id' AS column_name, 1 AS position, count(*) AS rows, count(loan_id) AS non_null FROM loans
UNION ALL SELECT 'user_id' AS column_name, 2 AS position, count(*) AS rows, count(user_id) AS non_null FROM loans
UNION ALL SELECT 'total_loan' AS column_name, 3 AS position, count(*) AS rows, count(total_loan) AS non_null FROM loans
UNION ALL SELECT 'year_of_loan' AS column_name, 4 AS position, count(*) AS rows, count(year_of_loan) AS non_null FROM loans
UNION ALL SELECT 'interest' AS column_name, 5 AS position, count(*) AS rows, count(interest) AS non_null FROM loans
UNION ALL SELECT 'monthly_payment' AS column_name, 6 AS position, count(*) AS rows, count(monthly_payment) AS non_null FROM loans
UNION ALL SELECT 'class' AS column_name, 7 AS position, count(*) AS rows, count(class) AS non_null FROM loans
UNION ALL SELECT 'sub_class' AS column_name, 8 AS position, count(*) AS rows, count(sub_class) AS non_null FROM loans
UNION ALL SELECT 'work_type' AS column_name, 9 AS position, count(*) AS rows, count(work_type) AS non_null FROM loans
UNION ALL SELECT 'employer_type' AS column_name, 10 AS position, count(*) AS rows, count(employer_type) AS non_null FROM loans
UNION ALL SELECT 'industry' AS column_name, 11 AS position, count(*) AS rows, count(industry) AS non_null FROM loans
UNION ALL SELECT 'work_year' AS column_name, 12 AS position, count(*) AS rows, count(work_year) AS non_null FROM loans
UNION ALL SELECT 'house_exist' AS column_name, 13 AS position, count(*) AS rows, count(house_exist) AS non_null FROM loans
UNION ALL SELECT 'house_loan_status' AS column_name, 14 AS position, count(*) AS rows, count(house_loan_status) AS non_null FROM loans
UNION ALL SELECT 'censor_status' AS column_name, 15 AS position, count(*) AS rows, count(censor_status) AS non_null FROM loans
UNION ALL SELECT 'issue_date' AS column_name, 16 AS position, count(*) AS rows, count(issue_date) AS non_null FROM loans
UNION ALL SELECT 'earlies_credit_mon' AS column_name, 17 AS position, count(*) AS rows, count(earlies_credit_mon) AS non_null FROM loans
UNION ALL SELECT 'marriage' AS column_name, 18 AS position, count(*) AS rows, count(marriage) AS non_null FROM loans
UNION ALL SELECT 'offsprings' AS column_name, 19 AS position, count(*) AS rows, count(offsprings) AS non_null FROM loans
UNION ALL SELECT 'use' AS column_name, 20 AS position, count(*) AS rows, count(use) AS non_null FROM loans
UNION ALL SELECT 'post_code' AS column_name, 21 AS position, count(*) AS rows, count(post_code) AS non_null FROM loans
UNION ALL SELECT 'region' AS column_name, 22 AS position, count(*) AS rows, count(region) AS non_null FROM loans
UNION ALL SELECT 'debt_loan_ratio' AS column_name, 23 AS position, count(*) AS rows, count(debt_loan_ratio) AS non_null FROM loans
UNION ALL SELECT 'del_in_18month' AS column_name, 24 AS position, count(*) AS rows, count(del_in_18month) AS non_null FROM loans
UNION ALL SELECT 'scoring_low' AS column_name, 25 AS position, count(*) AS rows, count(scoring_low) AS non_null FROM loans
UNION ALL SELECT 'scoring_high' AS column_name, 26 AS position, count(*) AS rows, count(scoring_high) AS non_null FROM loans
UNION ALL SELECT 'pub_dero_bankrup' AS column_name, 27 AS position, count(*) AS rows, count(pub_dero_bankrup) AS non_null FROM loans
UNION ALL SELECT 'early_return' AS column_name, 28 AS position, count(*) AS rows, count(early_return) AS non_null FROM loans
UNION ALL SELECT 'early_return_amount' AS column_name, 29 AS position, count(*) AS rows, count(early_return_amount) AS non_null FROM loans
UNION ALL SELECT 'early_return_amount_3mon' AS column_name, 30 AS position, count(*) AS rows, count(early_return_amount_3mon) AS non_null FROM loans
UNION ALL SELECT 'recircle_b' AS column_name, 31 AS position, count(*) AS rows, count(recircle_b) AS non_null FROM loans
UNION ALL SELECT 'recircle_u' AS column_name, 32 AS position, count(*) AS rows, count(recircle_u) AS non_null FROM loans
UNION ALL SELECT 'initial_list_status' AS column_name, 33 AS position, count(*) AS rows, count(initial_list_status) AS non_null FROM loans
UNION ALL SELECT 'title' AS column_name, 34 AS position, count(*) AS rows, count(title) AS non_null FROM loans
UNION ALL SELECT 'policy_code' AS column_name, 35 AS position, count(*) AS rows, count(policy_code) AS non_null FROM loans
UNION ALL SELECT 'f0' AS column_name, 36 AS position, count(*) AS rows, count(f0) AS non_null FROM loans
UNION ALL SELECT 'f1' AS column_name, 37 AS position, count(*) AS rows, count(f1) AS non_null FROM loans
UNION ALL SELECT 'f2' AS column_name, 38 AS position, count(*) AS rows, count(f2) AS non_null FROM loans
UNION ALL SELECT 'f3' AS column_name, 39 AS position, count(*) AS rows, count(f3) AS non_null FROM loans
UNION ALL SELECT 'f4' AS column_name, 40 AS position, count(*) AS rows, count(f4) AS non_null FROM loans
UNION ALL SELECT 'f5' AS column_name, 41 AS position, count(*) AS rows, count(f5) AS non_null FROM loans
UNION ALL SELECT 'is_default' AS column_name, 42 AS position, count(*) AS rows, count(is_default) AS non_null FROM loans
