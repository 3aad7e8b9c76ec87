SELECT symbol,
       first(sector ORDER BY "timestamp", "partition", "offset") AS sector,
       first(industry ORDER BY "timestamp", "partition", "offset") AS industry,
       CAST(sum(shares) AS BIGINT) AS shares,
       first(sharePrice ORDER BY "timestamp", "partition", "offset") AS sharePrice,
       first(customerId ORDER BY "timestamp", "partition", "offset") AS customerId,
       first(transactionTimestamp ORDER BY "timestamp", "partition", "offset") AS transactionTimestamp,
       first(purchase ORDER BY "timestamp", "partition", "offset") AS purchase
FROM trade_records WHERE status = 'ok' GROUP BY symbol
