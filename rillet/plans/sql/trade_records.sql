-- Decoded trade records of topic 'stock-transactions', one row per record id,
-- with status: empty, invalid or ok; key as text; dates UTC wall time.
SELECT "topic", "partition", "offset", "timestamp", "key", symbol, sector, industry,
       CASE WHEN status = 'ok' THEN coalesce(shares, 0) END AS shares,
       CASE WHEN status = 'ok' THEN coalesce(sharePrice, 0.0) END AS sharePrice,
       customerId, transactionTimestamp,
       CASE WHEN status = 'ok' THEN coalesce(lower(purchase_raw) = 'true', false) END AS purchase,
       status
FROM (
  SELECT *,
         CASE WHEN v IS NULL OR trim(v) IN ('', 'null') THEN 'empty'
              WHEN j IS NULL THEN 'invalid'
              WHEN (shares_raw IS NOT NULL AND shares IS NULL)
                OR (price_raw IS NOT NULL AND sharePrice IS NULL)
                OR (date_raw IS NOT NULL AND transactionTimestamp IS NULL) THEN 'invalid'
              ELSE 'ok' END AS status
  FROM (
    SELECT *,
           json_extract_string(j, '$.symbol') AS symbol,
           json_extract_string(j, '$.sector') AS sector,
           json_extract_string(j, '$.industry') AS industry,
           json_extract_string(j, '$.customerId') AS customerId,
           json_extract_string(j, '$.purchase') AS purchase_raw,
           CASE WHEN try_cast(shares_raw AS DOUBLE) = floor(try_cast(shares_raw AS DOUBLE))
                 AND try_cast(shares_raw AS DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(try_cast(shares_raw AS DOUBLE) AS INTEGER) END AS shares,
           try_cast(price_raw AS DOUBLE) AS sharePrice,
           try_strptime(regexp_replace(replace(replace(date_raw, chr(8239), ' '), chr(160), ' '),
                                       '^(\s*\S+ \d+, \d+),', '\1'),
                        '%b %-d, %Y %-I:%M:%S %p') AS transactionTimestamp
    FROM (
      SELECT *,
             json_extract_string(j, '$.shares') AS shares_raw,
             json_extract_string(j, '$.sharePrice') AS price_raw,
             json_extract_string(j, '$.transactionTimestamp') AS date_raw
      FROM (
        SELECT "topic", "partition", "offset", "timestamp", "key", v,
               CASE WHEN v IS NOT NULL AND trim(v) NOT IN ('', 'null') AND json_valid(v)
                         AND json_type(v) = 'OBJECT' THEN v END AS j
        FROM (SELECT DISTINCT "topic", "partition", "offset", "timestamp",
                     decode("key") AS "key", decode(value) AS v
              FROM trade_topic WHERE "topic" = 'stock-transactions')
      )
    )
  )
)
