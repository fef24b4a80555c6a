-- Account-days where several raw symbols share one comma-free symbol.
SELECT CAST(close_time AS DATE) AS dt_report, login_hash, server_hash,
       replace(symbol, ',', '') AS symbol, CAST(count(DISTINCT symbol) AS INTEGER) AS n_spellings
FROM trades
WHERE volume <> 0 AND contractsize IS NOT NULL AND close_time IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT trades.symbol) >= 2
