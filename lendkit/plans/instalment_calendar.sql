-- Instalments falling due in each calendar month: every loan pays monthly from the month after its issue.
WITH l AS (
  SELECT DISTINCT loan_id, year_of_loan, monthly_payment, is_default,
         CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN TRY_CAST(issue_date AS DATE) END AS issued
  FROM loans),
due AS (
  SELECT CAST(date_trunc('month', issued) + to_months(CAST(k AS INTEGER)) AS DATE) AS due_month, monthly_payment, is_default
  FROM l, range(1, 601) r(k)
  WHERE issued IS NOT NULL AND monthly_payment IS NOT NULL AND NOT isnan(monthly_payment)
    AND year_of_loan BETWEEN 1 AND 50 AND k <= 12 * year_of_loan)
SELECT due_month, count(*) AS instalments, sum(monthly_payment) AS amount,
       coalesce(sum(monthly_payment) FILTER (WHERE is_default = 1), 0) AS defaulted_amount
FROM due GROUP BY due_month
