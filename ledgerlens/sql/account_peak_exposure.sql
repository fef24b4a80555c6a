WITH traded AS (
    SELECT DISTINCT * FROM trades
    WHERE volume > 0 AND NOT isnan(volume) AND contractsize > 0 AND NOT isnan(contractsize) AND close_time IS NOT NULL
), windows AS (
    SELECT login_hash, server_hash, close_time, count(*) OVER day AS n,
           sum(CAST(volume * contractsize AS DECIMAL(38, 4))) OVER day AS amount
    FROM traded
    WINDOW day AS (PARTITION BY login_hash, server_hash ORDER BY close_time
                   RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW)
)
SELECT login_hash, server_hash, CAST(amount AS DOUBLE) AS peak_amount, close_time AS peak_end, n AS peak_trades,
       amount > 99999999 AS over_limit
FROM windows
QUALIFY row_number() OVER (PARTITION BY login_hash, server_hash ORDER BY amount DESC, close_time) = 1
