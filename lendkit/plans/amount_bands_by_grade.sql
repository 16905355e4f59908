-- Loan counts per grade A..G and 2,000-wide band, zeros included.
WITH ul AS (SELECT DISTINCT loan_id, class, total_loan FROM loans),
b AS (SELECT class, CASE WHEN total_loan >= 0 AND total_loan < 40000 AND NOT isnan(total_loan) THEN CAST(floor(total_loan / 2000) AS INTEGER) + 1 END AS band FROM ul WHERE class IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')),
r AS (SELECT class, band, count(*) AS count FROM b WHERE band IS NOT NULL GROUP BY class, band),
cells AS (SELECT g.class, CAST(i AS INTEGER) AS band FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F'), ('G')) g(class), range(1, 21) t(i))
SELECT cells.class, cells.band, CAST((cells.band - 1) * 2000 AS VARCHAR) || '-' || CAST(cells.band * 2000 AS VARCHAR) AS label,
       coalesce(r.count, 0) AS count
FROM cells LEFT JOIN r ON cells.class = r.class AND cells.band = r.band
