WITH held AS (
    SELECT DISTINCT *, (epoch_us(close_time) - epoch_us(open_time)) / 86400e6 AS days
    FROM trades WHERE open_time IS NOT NULL AND close_time IS NOT NULL
)
SELECT login_hash, server_hash, count(*) AS n_trades, count(*) FILTER (floor(days) > 365) AS n_long,
       count(*) FILTER (floor(days) > 365) / count(*) AS long_share, median(days) AS median_days,
       CAST(floor(max(days)) AS INTEGER) AS longest_days,
       list_sort(coalesce(list(DISTINCT symbol) FILTER (floor(days) > 365 AND symbol IS NOT NULL), [])) AS long_symbols
FROM held GROUP BY ALL HAVING n_long > 0
