-- Zero or negative volume with a positive contract size; NaN and NULL pass.
SELECT * FROM trades
WHERE volume <= 0 AND contractsize > 0 AND NOT isnan(volume) AND NOT isnan(contractsize)
