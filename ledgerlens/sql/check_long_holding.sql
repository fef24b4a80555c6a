-- Trades held more than 365 whole days.
SELECT * FROM (
  SELECT *, CAST(floor((epoch_us(close_time) - epoch_us(open_time)) / 86400000000.0) AS INTEGER) AS holding_days
  FROM trades)
WHERE holding_days > 365
