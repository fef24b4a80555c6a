-- Trades whose (login_hash, server_hash) matches no users row; NULL matches NULL.
SELECT t.*
FROM trades t
WHERE NOT EXISTS (
  SELECT 1 FROM users u
  WHERE u.login_hash IS NOT DISTINCT FROM t.login_hash
    AND u.server_hash IS NOT DISTINCT FROM t.server_hash)
