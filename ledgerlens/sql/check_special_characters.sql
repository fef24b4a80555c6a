-- Trades text values containing one of ! @ # $ % ^ & * ( ) , . ? / " ', one row per failing column.
SELECT *, 'login_hash' AS column_name FROM trades WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT *, 'server_hash' FROM trades WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT *, 'symbol' FROM trades WHERE regexp_matches(symbol, '[!@#$%^&*(),.?/"'']')
