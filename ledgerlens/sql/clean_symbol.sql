-- Each trade's symbol with every comma removed.
SELECT trade_id, symbol, replace(symbol, ',', '') AS clean_symbol FROM trades
