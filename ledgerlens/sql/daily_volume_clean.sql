-- Valid trades per close day, account and comma-free symbol.
SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
       replace(symbol, ',', '') AS symbol,
       count(*) AS trade_count, sum(volume) AS daily_volume
FROM trades
WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
GROUP BY 1, 2, 3, 4
