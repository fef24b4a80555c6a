-- Every copy of a whole trades row beyond its first.
SELECT trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time
FROM (SELECT *, row_number() OVER (
        PARTITION BY trade_id, login_hash, server_hash, symbol, volume, contractsize, open_time, close_time) AS copy_no
      FROM trades)
WHERE copy_no > 1
