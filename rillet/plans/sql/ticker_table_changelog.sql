SELECT t."partition", t."offset", t.symbol AS "key", t.deleted AS tombstone, t.price,
       CASE WHEN NOT t.deleted THEN json_extract_string(r.v, '$.symbol') END AS symbol
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, floor(epoch_us("timestamp") / 15000000)
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ticker_records WHERE symbol IS NOT NULL
) t
JOIN (SELECT DISTINCT "partition", "offset",
             CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
      FROM ticker_topic WHERE "topic" = 'stock-ticker') r
  ON t."partition" = r."partition" AND t."offset" = r."offset"
WHERE t.rn = 1
