SELECT t.customerId, t.symbol, c.name AS clientName, t.shares, p.price, t.shares * p.price AS value
FROM (SELECT customerId, symbol,
             CAST(sum(CASE WHEN purchase THEN shares ELSE -CAST(shares AS BIGINT) END) AS BIGINT) AS shares
      FROM trade_records
      WHERE status = 'ok' AND customerId IS NOT NULL AND symbol IS NOT NULL
      GROUP BY ALL) t
LEFT JOIN (SELECT symbol, price, deleted,
                  row_number() OVER (PARTITION BY symbol
                                     ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
           FROM ticker_records) p ON t.symbol = p.symbol AND p.rn = 1 AND NOT p.deleted
LEFT JOIN (SELECT DISTINCT customerId,
                  coalesce(lastName, 'null') || ', ' || coalesce(firstName, 'null') AS name
           FROM customer_directory) c ON t.customerId = c.customerId
