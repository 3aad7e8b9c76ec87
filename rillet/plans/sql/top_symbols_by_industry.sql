SELECT industry, CAST(rank AS INTEGER) AS rank, symbol, shares
FROM (
  SELECT industry, symbol, shares,
         row_number() OVER (PARTITION BY industry ORDER BY shares DESC, symbol ASC) AS rank
  FROM (SELECT industry, symbol, CAST(sum(shares) AS BIGINT) AS shares
        FROM trade_records
        WHERE status = 'ok' AND industry IS NOT NULL AND symbol IS NOT NULL
        GROUP BY industry, symbol)
)
WHERE rank <= 5
