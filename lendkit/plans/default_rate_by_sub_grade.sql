-- Default rate for each sub-grade of the grade scale, empty ones included.
WITH ul AS (SELECT DISTINCT loan_id, sub_class, is_default FROM loans),
r AS (SELECT sub_class, count(*) AS loans, CAST(sum(CASE WHEN is_default = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults FROM ul WHERE sub_class IS NOT NULL GROUP BY sub_class)
SELECT g.sub_class, g.class, g.grade_rank, g.sub_rank, coalesce(r.loans, 0) AS loans, coalesce(r.defaults, 0) AS defaults,
       CASE WHEN coalesce(r.loans, 0) = 0 THEN NULL ELSE CAST(r.defaults AS DOUBLE) / r.loans END AS default_rate
FROM grade_scale g LEFT JOIN r ON g.sub_class = r.sub_class
