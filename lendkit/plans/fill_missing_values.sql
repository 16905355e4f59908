-- The loan book, one row per loan, with every missing value set to -1.
SELECT coalesce(loan_id, -1) AS loan_id,
       coalesce(user_id, -1) AS user_id,
       CASE WHEN total_loan IS NULL OR isnan(total_loan) THEN -1.0 ELSE total_loan END AS total_loan,
       coalesce(year_of_loan, -1) AS year_of_loan,
       CASE WHEN interest IS NULL OR isnan(interest) THEN -1.0 ELSE interest END AS interest,
       CASE WHEN monthly_payment IS NULL OR isnan(monthly_payment) THEN -1.0 ELSE monthly_payment END AS monthly_payment,
       coalesce(class, '-1') AS class,
       coalesce(sub_class, '-1') AS sub_class,
       coalesce(work_type, '-1') AS work_type,
       coalesce(employer_type, '-1') AS employer_type,
       coalesce(industry, '-1') AS industry,
       coalesce(work_year, '-1') AS work_year,
       coalesce(house_exist, -1) AS house_exist,
       coalesce(house_loan_status, -1) AS house_loan_status,
       coalesce(censor_status, -1) AS censor_status,
       coalesce(issue_date, '-1') AS issue_date,
       coalesce(earlies_credit_mon, '-1') AS earlies_credit_mon,
       coalesce(marriage, -1) AS marriage,
       coalesce(offsprings, -1) AS offsprings,
       coalesce(use, -1) AS use,
       coalesce(post_code, -1) AS post_code,
       coalesce(region, -1) AS region,
       CASE WHEN debt_loan_ratio IS NULL OR isnan(debt_loan_ratio) THEN -1.0 ELSE debt_loan_ratio END AS debt_loan_ratio,
       CASE WHEN del_in_18month IS NULL OR isnan(del_in_18month) THEN -1.0 ELSE del_in_18month END AS del_in_18month,
       CASE WHEN scoring_low IS NULL OR isnan(scoring_low) THEN -1.0 ELSE scoring_low END AS scoring_low,
       CASE WHEN scoring_high IS NULL OR isnan(scoring_high) THEN -1.0 ELSE scoring_high END AS scoring_high,
       CASE WHEN pub_dero_bankrup IS NULL OR isnan(pub_dero_bankrup) THEN -1.0 ELSE pub_dero_bankrup END AS pub_dero_bankrup,
       CASE WHEN early_return IS NULL OR isnan(early_return) THEN -1.0 ELSE early_return END AS early_return,
       CASE WHEN early_return_amount IS NULL OR isnan(early_return_amount) THEN -1.0 ELSE early_return_amount END AS early_return_amount,
       CASE WHEN early_return_amount_3mon IS NULL OR isnan(early_return_amount_3mon) THEN -1.0 ELSE early_return_amount_3mon END AS early_return_amount_3mon,
       CASE WHEN recircle_b IS NULL OR isnan(recircle_b) THEN -1.0 ELSE recircle_b END AS recircle_b,
       CASE WHEN recircle_u IS NULL OR isnan(recircle_u) THEN -1.0 ELSE recircle_u END AS recircle_u,
       coalesce(initial_list_status, -1) AS initial_list_status,
       coalesce(title, -1) AS title,
       coalesce(policy_code, -1) AS policy_code,
       CASE WHEN f0 IS NULL OR isnan(f0) THEN -1.0 ELSE f0 END AS f0,
       CASE WHEN f1 IS NULL OR isnan(f1) THEN -1.0 ELSE f1 END AS f1,
       CASE WHEN f2 IS NULL OR isnan(f2) THEN -1.0 ELSE f2 END AS f2,
       CASE WHEN f3 IS NULL OR isnan(f3) THEN -1.0 ELSE f3 END AS f3,
       CASE WHEN f4 IS NULL OR isnan(f4) THEN -1.0 ELSE f4 END AS f4,
       CASE WHEN f5 IS NULL OR isnan(f5) THEN -1.0 ELSE f5 END AS f5,
       coalesce(is_default, -1) AS is_default
FROM (SELECT DISTINCT * FROM loans)
