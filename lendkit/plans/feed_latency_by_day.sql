-- Per UTC arrival day: lines, lines with a dated file name, and their lag behind that date.
WITH l AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(try_strptime(regexp_extract(file_name, '^orig_([0-9]{8})_', 1), '%Y%m%d') AS DATE) AS fdate
  FROM loan_lines),
g AS (SELECT day, CASE WHEN fdate IS NULL THEN NULL ELSE date_diff('day', fdate, day) END AS lag FROM l)
SELECT day, count(*) AS lines, count(lag) AS named_lines, avg(lag) AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count_if(lag >= 2) AS late_lines
FROM g GROUP BY day
