SELECT symbol, time_bucket(INTERVAL 1 HOUR, CAST("timestamp" AS TIMESTAMP)) AS barStart,
       arg_min(price, ("timestamp", "partition", "offset")) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", "partition", "offset")) AS close, count(*)::BIGINT AS quotes
FROM ticker_records WHERE symbol IS NOT NULL AND NOT deleted GROUP BY ALL
