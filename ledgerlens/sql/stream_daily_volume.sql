-- Daily valid volume per account and comma-free symbol over the current feed trades.
WITH parsed AS (
  SELECT file_name, line_no, received_at, login_hash, server_hash, symbol,
         trade_id AS trade_id_text, volume AS volume_text, contractsize AS contractsize_text,
         open_time AS open_time_text, close_time AS close_time_text,
         CASE WHEN regexp_full_match(trade_id, '[+-]?[0-9]+') THEN TRY_CAST(trade_id AS BIGINT) END AS trade_id,
         CASE WHEN volume = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(volume, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(volume AS DOUBLE) END AS volume,
         CASE WHEN contractsize = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(contractsize, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(contractsize AS DOUBLE) END AS contractsize,
         CASE WHEN regexp_full_match(open_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(open_time AS TIMESTAMP) END AS open_time,
         CASE WHEN regexp_full_match(close_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(close_time AS TIMESTAMP) END AS close_time
  FROM trade_feed),
checked AS (
  SELECT *, CASE WHEN trade_id IS NULL THEN 'bad_trade_id'
                 WHEN volume_text IS NOT NULL AND volume IS NULL THEN 'bad_volume'
                 WHEN contractsize_text IS NOT NULL AND contractsize IS NULL THEN 'bad_contractsize'
                 WHEN open_time_text IS NOT NULL AND open_time IS NULL THEN 'bad_open_time'
                 WHEN close_time_text IS NOT NULL AND close_time IS NULL THEN 'bad_close_time' END AS reason
  FROM parsed),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id
                                 ORDER BY received_at DESC, file_name DESC, line_no DESC) AS arrival_rank
    FROM checked WHERE reason IS NULL)
  WHERE arrival_rank = 1)
SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash, replace(symbol, ',', '') AS symbol,
       count(*) AS trade_count, sum(volume) AS daily_volume
FROM latest
WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
GROUP BY 1, 2, 3, 4
