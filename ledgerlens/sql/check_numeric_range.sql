-- Volume or contract size below 0 or above 99,999,999 (NaN and NULL pass), one row per failing column.
SELECT *, 'volume' AS column_name FROM trades
WHERE NOT isnan(volume) AND (volume < 0 OR volume > 99999999)
UNION ALL
SELECT *, 'contractsize' FROM trades
WHERE NOT isnan(contractsize) AND (contractsize < 0 OR contractsize > 99999999)
