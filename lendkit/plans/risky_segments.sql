WITH book AS (
    SELECT DISTINCT loan_id, is_default, year_of_loan, class, work_type, employer_type, lower(industry) AS industry, work_year,
           house_exist, house_loan_status, censor_status, marriage, offsprings, use, region, initial_list_status
    FROM loans
),
items AS (
    SELECT loan_id, is_default, unnest([
        {'place': 1, 'name': 'year_of_loan', 'value': year_of_loan::VARCHAR}, {'place': 2, 'name': 'class', 'value': class},
        {'place': 3, 'name': 'work_type', 'value': work_type}, {'place': 4, 'name': 'employer_type', 'value': employer_type},
        {'place': 5, 'name': 'industry', 'value': industry}, {'place': 6, 'name': 'work_year', 'value': work_year},
        {'place': 7, 'name': 'house_exist', 'value': house_exist::VARCHAR}, {'place': 8, 'name': 'house_loan_status', 'value': house_loan_status::VARCHAR},
        {'place': 9, 'name': 'censor_status', 'value': censor_status::VARCHAR}, {'place': 10, 'name': 'marriage', 'value': marriage::VARCHAR},
        {'place': 11, 'name': 'offsprings', 'value': offsprings::VARCHAR}, {'place': 12, 'name': 'use', 'value': use::VARCHAR},
        {'place': 13, 'name': 'region', 'value': region::VARCHAR}, {'place': 14, 'name': 'initial_list_status', 'value': initial_list_status::VARCHAR}
    ]) AS i
    FROM book
),
combined AS (
    SELECT [a.i] AS s, a.is_default FROM items a
    UNION ALL
    SELECT [a.i, b.i], a.is_default FROM items a JOIN items b ON a.loan_id = b.loan_id AND a.i.place < b.i.place
    UNION ALL
    SELECT [a.i, b.i, c.i], a.is_default
    FROM items a JOIN items b ON a.loan_id = b.loan_id AND a.i.place < b.i.place JOIN items c ON b.loan_id = c.loan_id AND b.i.place < c.i.place
),
counts AS (SELECT s::VARCHAR AS key, any_value(s) AS s, count(*)::HUGEINT AS n, count(*) FILTER (is_default = 1)::HUGEINT AS d FROM combined GROUP BY key),
whole AS (SELECT count(*)::HUGEINT AS n, count(*) FILTER (is_default = 1)::HUGEINT AS d FROM book),
risky AS (SELECT c.*, w.n AS all_n, w.d AS all_d FROM counts c, whole w WHERE c.d > 0 AND 100 * c.n >= w.n AND 2 * c.d * w.n >= 3 * w.d * c.n),
dropped AS (
    SELECT r.key, list_filter(r.s, lambda i: i.place != p.place)::VARCHAR AS parent
    FROM risky r, unnest(r.s) AS t(p) WHERE len(r.s) > 1
),
failed AS (
    SELECT x.key FROM dropped x JOIN counts p ON p.key = x.parent JOIN risky r ON r.key = x.key WHERE 10 * r.d * p.n < 11 * p.d * r.n
)
SELECT list_transform(s, lambda i: i.name), list_transform(s, lambda i: i.value), n::BIGINT, d::BIGINT, d / n, (d / n) / (all_d / all_n)
FROM risky WHERE key NOT IN (SELECT key FROM failed)
