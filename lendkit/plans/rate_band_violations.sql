-- Loans whose rate lies outside their sub-grade band.
WITH ul AS (SELECT DISTINCT loan_id, sub_class, interest FROM loans)
SELECT ul.loan_id, ul.sub_class, ul.interest, g.rate_low, g.rate_high
FROM ul JOIN grade_scale g ON ul.sub_class = g.sub_class
WHERE ul.interest IS NOT NULL AND NOT isnan(ul.interest) AND (ul.interest < g.rate_low OR ul.interest > g.rate_high)
