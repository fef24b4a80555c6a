-- Trades with any NULL value or a NaN volume or contract size.
SELECT * FROM trades
WHERE trade_id IS NULL OR login_hash IS NULL OR server_hash IS NULL OR symbol IS NULL
   OR volume IS NULL OR contractsize IS NULL OR open_time IS NULL OR close_time IS NULL
   OR isnan(volume) OR isnan(contractsize)
