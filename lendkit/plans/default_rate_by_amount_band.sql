-- Loans, defaults and default rate per 2,000-wide band below 40,000, all 20 bands.
WITH ul AS (SELECT DISTINCT loan_id, total_loan, is_default FROM loans),
b AS (SELECT CASE WHEN total_loan >= 0 AND total_loan < 40000 AND NOT isnan(total_loan) THEN CAST(floor(total_loan / 2000) AS INTEGER) + 1 END AS band, is_default FROM ul),
r AS (SELECT band, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults FROM b WHERE band IS NOT NULL GROUP BY band),
bands AS (SELECT CAST(i AS INTEGER) AS band FROM range(1, 21) t(i))
SELECT bands.band, CAST((bands.band - 1) * 2000 AS VARCHAR) || '-' || CAST(bands.band * 2000 AS VARCHAR) AS label,
       coalesce(r.loans, 0) AS loans, coalesce(r.defaults, 0) AS defaults,
       CASE WHEN coalesce(r.loans, 0) = 0 THEN NULL ELSE CAST(r.defaults AS DOUBLE) / r.loans END AS default_rate
FROM bands LEFT JOIN r ON bands.band = r.band
