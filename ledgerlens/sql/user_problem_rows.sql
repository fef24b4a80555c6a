-- Users rows failing an issue rule, once per rule and column, with the reason.
SELECT login_hash, server_hash, currency, enable, 'edge_spaces' AS rule, CAST('login_hash' AS VARCHAR) AS column_name
FROM users WHERE starts_with(login_hash, ' ') OR ends_with(login_hash, ' ')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'special_characters' AS rule, CAST('login_hash' AS VARCHAR) AS column_name
FROM users WHERE regexp_matches(login_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'long_string' AS rule, CAST('login_hash' AS VARCHAR) AS column_name
FROM users WHERE length(login_hash) > 50
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'edge_spaces' AS rule, CAST('server_hash' AS VARCHAR) AS column_name
FROM users WHERE starts_with(server_hash, ' ') OR ends_with(server_hash, ' ')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'special_characters' AS rule, CAST('server_hash' AS VARCHAR) AS column_name
FROM users WHERE regexp_matches(server_hash, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'long_string' AS rule, CAST('server_hash' AS VARCHAR) AS column_name
FROM users WHERE length(server_hash) > 50
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'edge_spaces' AS rule, CAST('currency' AS VARCHAR) AS column_name
FROM users WHERE starts_with(currency, ' ') OR ends_with(currency, ' ')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'special_characters' AS rule, CAST('currency' AS VARCHAR) AS column_name
FROM users WHERE regexp_matches(currency, '[!@#$%^&*(),.?/"'']')
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'long_string' AS rule, CAST('currency' AS VARCHAR) AS column_name
FROM users WHERE length(currency) > 50
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'missing_value' AS rule, CAST(NULL AS VARCHAR) AS column_name
FROM users WHERE login_hash IS NULL OR server_hash IS NULL OR currency IS NULL OR enable IS NULL
UNION ALL
SELECT login_hash, server_hash, currency, enable, 'duplicate_row', CAST(NULL AS VARCHAR)
FROM (SELECT *, row_number() OVER (PARTITION BY login_hash, server_hash, currency, enable) AS copy_no FROM users)
WHERE copy_no > 1
