SELECT "partition", "offset", symbol, price FROM ticker_records WHERE symbol IS NOT NULL
