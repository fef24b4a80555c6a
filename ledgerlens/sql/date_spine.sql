-- Every day from 2020-06-01 to 2020-09-30.
SELECT CAST(d AS DATE) AS dt_report
FROM generate_series(TIMESTAMP '2020-06-01', TIMESTAMP '2020-09-30', INTERVAL 1 DAY) AS g(d)
