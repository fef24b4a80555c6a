-- Distinct enabled accounts with their currency.
SELECT DISTINCT login_hash, server_hash, currency FROM users WHERE enable = 1
