WITH different AS (
    SELECT DISTINCT * FROM trades
), spelt AS (
    SELECT *, trim(translate(symbol, '!@#$%^&*(),.?/"''', ''), ' ') AS plain FROM different
), mended AS (
    SELECT * REPLACE (CASE WHEN plain IN (SELECT symbol FROM different WHERE symbol IS NOT NULL) THEN plain ELSE symbol END AS symbol)
    FROM spelt
), sizes AS (
    SELECT symbol, contractsize AS usual
    FROM mended
    WHERE symbol IS NOT NULL AND contractsize IS NOT NULL AND NOT isnan(contractsize)
    GROUP BY symbol, contractsize
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, contractsize) = 1
)
SELECT trade_id, login_hash, server_hash, m.symbol, volume,
       CASE WHEN contractsize IS NULL OR isnan(contractsize) THEN usual ELSE contractsize END AS contractsize,
       open_time, close_time
FROM mended AS m LEFT JOIN sizes AS s ON m.symbol = s.symbol
