-- Superseded good feed arrivals whose trade's latest arrival changed a value.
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
  WHERE arrival_rank = 1),
versions AS (
  SELECT c.*, l.file_name AS latest_file_name, l.line_no AS latest_line_no, l.received_at AS latest_received_at,
         l.login_hash AS l_login, l.server_hash AS l_server, l.symbol AS l_symbol, l.volume AS latest_volume,
         l.contractsize AS l_cs, l.open_time AS l_open, l.close_time AS l_close
  FROM checked c JOIN latest l ON c.trade_id = l.trade_id
  WHERE c.reason IS NULL
    AND NOT (c.file_name = l.file_name AND c.line_no = l.line_no AND c.received_at = l.received_at)),
changes AS (
  SELECT *, concat_ws(',',
           CASE WHEN login_hash IS DISTINCT FROM l_login THEN 'login_hash' END,
           CASE WHEN server_hash IS DISTINCT FROM l_server THEN 'server_hash' END,
           CASE WHEN symbol IS DISTINCT FROM l_symbol THEN 'symbol' END,
           CASE WHEN volume IS DISTINCT FROM latest_volume THEN 'volume' END,
           CASE WHEN contractsize IS DISTINCT FROM l_cs THEN 'contractsize' END,
           CASE WHEN open_time IS DISTINCT FROM l_open THEN 'open_time' END,
           CASE WHEN close_time IS DISTINCT FROM l_close THEN 'close_time' END) AS changed_columns
  FROM versions)
SELECT trade_id, file_name, line_no, received_at, latest_file_name, latest_line_no, latest_received_at,
       changed_columns, volume, latest_volume
FROM changes WHERE changed_columns <> ''
