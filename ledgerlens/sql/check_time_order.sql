-- Trades opened strictly after they closed.
SELECT * FROM trades WHERE open_time > close_time
