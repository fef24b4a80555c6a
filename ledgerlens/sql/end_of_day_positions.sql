SELECT CAST(d AS DATE) AS dt_report, login_hash, server_hash, replace(symbol, ',', '') AS symbol, count(*) AS open_trades,
       sum(volume) AS open_volume, sum(volume * contractsize) AS open_amount, min(open_time) AS oldest_open
FROM (SELECT DISTINCT * FROM trades WHERE volume <> 0 AND contractsize IS NOT NULL) AS t
JOIN range(DATE '2020-06-01', DATE '2020-10-01', INTERVAL 1 DAY) AS days(d)
  ON open_time < d + INTERVAL 1 DAY AND close_time >= d + INTERVAL 1 DAY
GROUP BY ALL
