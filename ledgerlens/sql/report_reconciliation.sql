WITH judged AS (
    SELECT CAST(close_time AS DATE) AS dt_report, volume,
           CASE WHEN close_time IS NULL OR close_time < '2020-06-01' OR close_time >= '2020-10-01' THEN 'outside_calendar'
                WHEN volume IS NULL OR volume = 0 THEN 'no_volume'
                WHEN contractsize IS NULL THEN 'no_contractsize'
                WHEN NOT EXISTS (SELECT 1 FROM users AS u WHERE u.login_hash = t.login_hash AND u.server_hash = t.server_hash) THEN 'unregistered'
                WHEN NOT EXISTS (SELECT 1 FROM users AS u WHERE u.login_hash = t.login_hash AND u.server_hash = t.server_hash AND enable = 1) THEN 'disabled'
                WHEN NOT EXISTS (SELECT 1 FROM trades AS o WHERE o.login_hash = t.login_hash AND o.server_hash = t.server_hash
                                 AND o.symbol = replace(t.symbol, ',', '')) THEN 'symbol_lost'
                ELSE 'reported' END AS status
    FROM trades AS t
)
SELECT dt_report, status, count(*) AS n_trades, sum(volume) AS volume FROM judged GROUP BY ALL
