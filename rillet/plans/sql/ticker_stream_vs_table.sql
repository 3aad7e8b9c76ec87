SELECT 'stream' AS sink, "partition", "offset", symbol, price FROM ticker_records
UNION ALL
SELECT 'table', "partition", "offset", symbol, price
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, floor(epoch_us("timestamp") / 15000000)
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ticker_records WHERE symbol IS NOT NULL
)
WHERE rn = 1
