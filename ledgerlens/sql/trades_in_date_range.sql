-- Trades closed on a day from 2020-06-01 to 2020-09-30 inclusive.
SELECT * FROM trades
WHERE close_time >= TIMESTAMP '2020-06-01 00:00:00' AND close_time < TIMESTAMP '2020-10-01 00:00:00'
