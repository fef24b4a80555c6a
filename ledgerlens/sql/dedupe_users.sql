-- Each distinct users row once.
SELECT DISTINCT login_hash, server_hash, currency, enable FROM users
