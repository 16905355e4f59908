-- censor_status distribution among loans with tenure above 5.
WITH ul AS (SELECT DISTINCT loan_id, work_year, censor_status FROM loans),
t AS (SELECT censor_status FROM ul WHERE (CASE WHEN work_year IS NULL OR work_year = '' OR starts_with(work_year, '<') THEN 0
            WHEN split_part(work_year, ' ', 1) = '10+' THEN 10
            WHEN regexp_matches(split_part(work_year, ' ', 1), '^[+-]?[0-9]+$') THEN TRY_CAST(split_part(work_year, ' ', 1) AS INTEGER)
       END) > 5),
c AS (SELECT censor_status, count(*) AS count FROM t GROUP BY 1)
SELECT censor_status, count, CAST(count AS DOUBLE) / sum(count) OVER () AS share FROM c
