WITH parsed AS (
    SELECT received_at, file_name, line_no, login_hash, server_hash, symbol,
           trade_id AS id_text, volume AS volume_text, contractsize AS size_text, open_time AS open_text, close_time AS close_text,
           CASE WHEN regexp_full_match(trade_id, '[+-]?[0-9]+') THEN try_cast(trade_id AS BIGINT) END AS trade_id,
           CASE WHEN regexp_full_match(volume, 'NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(volume AS DOUBLE) END AS volume,
           CASE WHEN regexp_full_match(contractsize, 'NaN|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(contractsize AS DOUBLE) END AS contractsize,
           CASE WHEN regexp_full_match(open_time, '[0-9-]{10}[ T][0-9:]{8}(\.[0-9]{1,6})?') THEN try_cast(open_time AS TIMESTAMP) END AS open_time,
           CASE WHEN regexp_full_match(close_time, '[0-9-]{10}[ T][0-9:]{8}(\.[0-9]{1,6})?') THEN try_cast(close_time AS TIMESTAMP) END AS close_time
    FROM trade_feed
), latest AS (
    SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time FROM parsed
    WHERE trade_id IS NOT NULL AND (volume_text IS NULL OR volume IS NOT NULL) AND (size_text IS NULL OR contractsize IS NOT NULL)
      AND (open_text IS NULL OR open_time IS NOT NULL) AND (close_text IS NULL OR close_time IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
), stored AS (
    SELECT DISTINCT * FROM trades
), versions AS (
    SELECT *, true AS old, trade_id NOT IN (SELECT trade_id FROM latest) AS new FROM stored
    UNION ALL SELECT *, false, true FROM latest
), sums AS (
    SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash, replace(symbol, ',', '') AS symbol,
           count(*) FILTER (old) AS old_count, count(*) FILTER (new) AS new_count,
           coalesce(bool_or(isnan(volume)) FILTER (old), false) AS old_nan, coalesce(bool_or(isnan(volume)) FILTER (new), false) AS new_nan,
           coalesce(sum(CAST(CASE WHEN NOT isnan(volume) THEN volume END AS DECIMAL(38, 8))) FILTER (old), 0) AS old_sum,
           coalesce(sum(CAST(CASE WHEN NOT isnan(volume) THEN volume END AS DECIMAL(38, 8))) FILTER (new), 0) AS new_sum
    FROM versions
    WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
    GROUP BY ALL
)
SELECT dt_report, login_hash, server_hash, symbol, old_count, new_count,
       CASE WHEN old_nan THEN CAST('NaN' AS DOUBLE) ELSE CAST(old_sum AS DOUBLE) END AS old_volume,
       CASE WHEN new_nan THEN CAST('NaN' AS DOUBLE) ELSE CAST(new_sum AS DOUBLE) END AS new_volume
FROM sums
WHERE old_count <> new_count OR old_nan <> new_nan OR (NOT old_nan AND old_sum <> new_sum)
