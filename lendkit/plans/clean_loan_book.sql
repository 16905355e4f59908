-- The loan book, one row per loan, with repaired rates, one spelling per industry, and typed tenure and dates.
WITH l AS (
  SELECT DISTINCT * REPLACE (
    trim(regexp_replace(replace(industry, '&amp;', '&'), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS industry)
  FROM loans),
spelled AS (
  SELECT lower(industry) AS folded, industry, count(*) AS n FROM l WHERE industry IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT folded, industry AS spelling FROM spelled
  QUALIFY row_number() OVER (PARTITION BY folded ORDER BY n DESC, industry) = 1),
months AS (
  SELECT loan_id, regexp_extract(earlies_credit_mon, '^([A-Za-z]{3})-([0-9]{4})$', ['m', 'y']) AS late,
         regexp_extract(earlies_credit_mon, '^([0-9]{1,2})-([A-Za-z]{3})$', ['y', 'm']) AS early
  FROM (SELECT DISTINCT loan_id, earlies_credit_mon FROM loans)),
credit AS (
  SELECT loan_id, list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                lower(CASE WHEN late.m <> '' THEN late.m ELSE early.m END)) AS m,
         CASE WHEN late.m <> '' THEN TRY_CAST(late.y AS INTEGER)
              WHEN TRY_CAST(early.y AS INTEGER) <= 19 THEN 2000 + TRY_CAST(early.y AS INTEGER)
              ELSE 1900 + TRY_CAST(early.y AS INTEGER) END AS y
  FROM months)
SELECT l.* REPLACE (
    CASE WHEN interest > 0 AND interest < 1 THEN interest * 100 ELSE interest END AS interest,
    best.spelling AS industry,
    CASE WHEN work_year IS NULL OR work_year = '' OR starts_with(work_year, '<') THEN 0
         WHEN split_part(work_year, ' ', 1) = '10+' THEN 10
         WHEN regexp_full_match(split_part(work_year, ' ', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(work_year, ' ', 1) AS INTEGER) END AS work_year,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST(issue_date AS DATE) END AS issue_date,
    CASE WHEN credit.m IS NOT NULL AND credit.y IS NOT NULL THEN make_date(credit.y, credit.m, 1) END AS earlies_credit_mon)
FROM l LEFT JOIN best ON lower(l.industry) = best.folded LEFT JOIN credit ON l.loan_id = credit.loan_id
