-- Frequency-ranked index of every value of the five categorical columns.
WITH ul AS (SELECT DISTINCT loan_id, work_type, employer_type, industry, class, sub_class FROM loans),
v AS (SELECT 'work_type' AS column_name, coalesce(work_type, '-1') AS value FROM ul
  UNION ALL SELECT 'employer_type' AS column_name, coalesce(employer_type, '-1') AS value FROM ul
  UNION ALL SELECT 'industry' AS column_name, coalesce(industry, '-1') AS value FROM ul
  UNION ALL SELECT 'class' AS column_name, coalesce(class, '-1') AS value FROM ul
  UNION ALL SELECT 'sub_class' AS column_name, coalesce(sub_class, '-1') AS value FROM ul),
c AS (SELECT column_name, value, count(*) AS count FROM v GROUP BY 1, 2)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) - 1 AS INTEGER) AS index
FROM c
