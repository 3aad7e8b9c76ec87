SELECT symbol, price, "partition", "offset"
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ticker_records WHERE symbol IS NOT NULL
)
WHERE rn = 1 AND NOT deleted
