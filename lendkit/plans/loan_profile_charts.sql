-- Grade chart (A..G with percentages) and amount chart (20 bands) as one table.
WITH ul AS (SELECT DISTINCT loan_id, class, total_loan FROM loans),
grades AS (SELECT * FROM (VALUES (1, 'A'), (2, 'B'), (3, 'C'), (4, 'D'), (5, 'E'), (6, 'F'), (7, 'G')) g(position, label)),
gc AS (SELECT grades.position, grades.label, (SELECT count(*) FROM ul WHERE ul.class = grades.label) AS count FROM grades),
b AS (SELECT CASE WHEN total_loan >= 0 AND total_loan < 40000 AND NOT isnan(total_loan) THEN CAST(floor(total_loan / 2000) AS INTEGER) + 1 END AS band FROM ul),
bc AS (SELECT CAST(i AS INTEGER) AS position, CAST((i - 1) * 2000 AS VARCHAR) || '-' || CAST(i * 2000 AS VARCHAR) AS label,
              (SELECT count(*) FROM b WHERE b.band = i) AS count FROM range(1, 21) t(i))
SELECT 'grade' AS chart, CAST(position AS INTEGER) AS position, label, count,
       CASE WHEN sum(count) OVER () = 0 THEN NULL ELSE 100.0 * count / sum(count) OVER () END AS pct FROM gc
UNION ALL
SELECT 'amount' AS chart, position, label, count, CAST(NULL AS DOUBLE) AS pct FROM bc
