SELECT "partition", "offset", symbol, CAST(shares AS BIGINT) AS shares, industry
FROM trade_records WHERE status = 'ok'
