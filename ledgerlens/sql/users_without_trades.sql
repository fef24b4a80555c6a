-- Users rows whose (login_hash, server_hash) matches no trades row; NULL matches NULL.
SELECT u.*
FROM users u
WHERE NOT EXISTS (
  SELECT 1 FROM trades t
  WHERE u.login_hash IS NOT DISTINCT FROM t.login_hash
    AND u.server_hash IS NOT DISTINCT FROM t.server_hash)
