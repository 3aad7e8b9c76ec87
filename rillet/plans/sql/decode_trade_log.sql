SELECT "partition", "offset", "key", symbol, sector, industry, shares, sharePrice, customerId,
       transactionTimestamp, purchase
FROM trade_records WHERE status = 'ok'
