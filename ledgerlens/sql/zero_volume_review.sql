WITH different AS (
    SELECT DISTINCT *, replace(symbol, ',', '') AS plain FROM trades WHERE contractsize > 0 AND NOT isnan(contractsize)
), pairs AS (
    SELECT q.trade_id AS asked, p.trade_id, p.volume, abs(epoch_us(p.open_time) - epoch_us(q.open_time)) AS gap
    FROM different AS q JOIN different AS p
      ON q.login_hash IS NOT DISTINCT FROM p.login_hash AND q.server_hash IS NOT DISTINCT FROM p.server_hash AND q.plain IS NOT DISTINCT FROM p.plain
    WHERE q.volume <= 0 AND p.volume > 0 AND NOT isnan(p.volume)
), nearest AS (
    SELECT * FROM pairs WHERE gap IS NOT NULL QUALIFY row_number() OVER (PARTITION BY asked ORDER BY gap, trade_id) = 1
), usual AS (
    SELECT asked, median(volume) AS usual_volume FROM pairs GROUP BY asked
)
SELECT q.trade_id, q.login_hash, q.server_hash, q.symbol, q.volume, q.contractsize, q.open_time, q.close_time,
       n.trade_id AS nearest_trade_id, n.volume AS nearest_volume, n.gap / 1e6 AS gap_seconds, usual_volume
FROM different AS q LEFT JOIN nearest AS n ON n.asked = q.trade_id LEFT JOIN usual AS u ON u.asked = q.trade_id
WHERE q.volume <= 0
