WITH parsed AS (
    SELECT received_at, file_name, line_no, login_hash, server_hash, symbol,
           trade_id AS id_text, volume AS volume_text, contractsize AS size_text, open_time AS open_text, close_time AS close_text,
           CASE WHEN regexp_full_match(trade_id, '[+-]?[0-9]+') THEN try_cast(trade_id AS BIGINT) END AS trade_id,
           CASE WHEN regexp_full_match(volume, 'NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(volume AS DOUBLE) END AS volume,
           CASE WHEN regexp_full_match(contractsize, 'NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(contractsize AS DOUBLE) END AS contractsize,
           CASE WHEN regexp_full_match(open_time, '[0-9-]{10}[ T][0-9:]{8}(\.[0-9]{1,6})?') THEN try_cast(open_time AS TIMESTAMP) END AS open_time,
           CASE WHEN regexp_full_match(close_time, '[0-9-]{10}[ T][0-9:]{8}(\.[0-9]{1,6})?') THEN try_cast(close_time AS TIMESTAMP) END AS close_time
    FROM trade_feed
), good AS (
    SELECT * FROM parsed
    WHERE trade_id IS NOT NULL AND (volume_text IS NULL OR volume IS NOT NULL) AND (size_text IS NULL OR contractsize IS NOT NULL)
      AND (open_text IS NULL OR open_time IS NOT NULL) AND (close_text IS NULL OR close_time IS NOT NULL)
), moments AS (
    SELECT lag_days, CAST(d AS DATE) AS dt_report, d + INTERVAL 1 DAY * (lag_days + 1) AS deadline
    FROM (SELECT DISTINCT CAST(close_time AS DATE) AS d FROM good WHERE close_time IS NOT NULL), (SELECT unnest([0, 1, 7, 30]) AS lag_days)
    UNION ALL SELECT DISTINCT -1, CAST(close_time AS DATE), TIMESTAMP '9999-01-01' FROM good WHERE close_time IS NOT NULL
), known AS (
    SELECT lag_days, dt_report, volume, contractsize, close_time FROM moments JOIN good ON received_at < deadline
    QUALIFY row_number() OVER (PARTITION BY lag_days, dt_report, trade_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), sums AS (
    SELECT lag_days, dt_report, count(*) AS n, sum(volume) AS volume FROM known
    WHERE CAST(close_time AS DATE) = dt_report AND volume <> 0 AND contractsize IS NOT NULL GROUP BY ALL
)
SELECT m.dt_report, m.lag_days, coalesce(s.n, 0) AS trade_count, coalesce(s.volume, 0) AS daily_volume,
       f.n AS final_count, f.volume AS final_volume, coalesce(s.n, 0) / f.n AS completeness
FROM moments AS m JOIN sums AS f ON f.dt_report = m.dt_report AND f.lag_days = -1
LEFT JOIN sums AS s ON s.dt_report = m.dt_report AND s.lag_days = m.lag_days
WHERE m.lag_days >= 0
