-- Whole days held: floor of elapsed microseconds over a day's microseconds.
SELECT trade_id, open_time, close_time,
       CAST(floor((epoch_us(close_time) - epoch_us(open_time)) / 86400000000.0) AS INTEGER) AS holding_days
FROM trades
