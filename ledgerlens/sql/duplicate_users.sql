-- Every copy of a whole users row beyond its first.
SELECT login_hash, server_hash, currency, enable
FROM (SELECT *, row_number() OVER (PARTITION BY login_hash, server_hash, currency, enable) AS copy_no
      FROM users)
WHERE copy_no > 1
