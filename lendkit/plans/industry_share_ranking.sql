-- Industries ranked by distinct loans, lower-cased key, with shares.
WITH ul AS (SELECT DISTINCT loan_id, industry FROM loans),
c AS (SELECT lower(industry) AS industry, count(*) AS count FROM ul GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, industry ASC NULLS LAST) AS INTEGER) AS rank,
       industry, count, CAST(count AS DOUBLE) / sum(count) OVER () AS share
FROM c
