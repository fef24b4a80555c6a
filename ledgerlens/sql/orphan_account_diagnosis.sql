WITH accounts AS (
    SELECT login_hash, server_hash, count(*) AS n_trades, min(close_time) AS first_close, max(close_time) AS last_close
    FROM trades AS t
    WHERE NOT EXISTS (
        SELECT 1 FROM users AS u
        WHERE u.login_hash IS NOT DISTINCT FROM t.login_hash AND u.server_hash IS NOT DISTINCT FROM t.server_hash)
    GROUP BY ALL
), small AS (
    SELECT server_hash, translate(trim(login_hash, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain FROM users
)
SELECT login_hash, server_hash,
       CASE WHEN login_hash IS NULL OR server_hash IS NULL THEN 'incomplete'
            WHEN (server_hash, translate(trim(login_hash, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
                 IN (SELECT (server_hash, plain) FROM small WHERE server_hash IS NOT NULL AND plain IS NOT NULL) THEN 'misspelt'
            WHEN login_hash IN (SELECT login_hash FROM users WHERE login_hash IS NOT NULL) THEN 'other_server'
            ELSE 'unknown' END AS reason,
       n_trades, first_close, last_close,
       list_sort(coalesce((SELECT list(DISTINCT u.server_hash) FROM users AS u
                           WHERE u.login_hash = accounts.login_hash AND u.server_hash IS NOT NULL), [])) AS registered_servers
FROM accounts
