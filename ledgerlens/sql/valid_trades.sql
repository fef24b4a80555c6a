-- Trades that count toward volume: non-zero volume (NaN counts) and a known contract size.
SELECT * FROM trades WHERE volume <> 0 AND contractsize IS NOT NULL
