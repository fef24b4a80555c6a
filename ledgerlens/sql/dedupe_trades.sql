-- Each distinct trades row once.
SELECT DISTINCT * FROM trades
