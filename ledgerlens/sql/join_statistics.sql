-- Trade volume statistics per account currency.
SELECT u.currency, count(*) AS n_trades, sum(t.volume) AS total_volume, avg(t.volume) AS mean_volume,
       min(t.volume) AS min_volume, max(t.volume) AS max_volume, stddev_samp(t.volume) AS stddev_volume
FROM (SELECT DISTINCT login_hash, server_hash, currency FROM users) u
JOIN trades t ON u.login_hash = t.login_hash AND u.server_hash = t.server_hash
WHERE t.volume IS NOT NULL AND NOT isnan(t.volume)
GROUP BY u.currency
