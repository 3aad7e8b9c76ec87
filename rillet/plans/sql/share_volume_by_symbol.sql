SELECT symbol, CAST(sum(shares) AS BIGINT) AS shares,
       first(industry ORDER BY "timestamp", "partition", "offset") AS industry
FROM trade_records WHERE status = 'ok' GROUP BY symbol
