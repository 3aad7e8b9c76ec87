-- Decoded ticker records of topic 'stock-ticker', one row per record id:
-- symbol is the key as text; a null, empty or 'null' value is a delete
-- (price null); invalid JSON is left out; an absent price is 0.0.
SELECT "topic", "partition", "offset", "timestamp", symbol,
       CASE WHEN NOT deleted THEN coalesce(price, 0.0) END AS price, deleted
FROM (
  SELECT *, try_cast(price_raw AS DOUBLE) AS price
  FROM (
    SELECT *, json_extract_string(j, '$.price') AS price_raw
    FROM (
      SELECT "topic", "partition", "offset", "timestamp", symbol,
             v IS NULL OR trim(v) IN ('', 'null') AS deleted,
             CASE WHEN v IS NOT NULL AND trim(v) NOT IN ('', 'null') AND json_valid(v)
                       AND json_type(v) = 'OBJECT' THEN v END AS j
      FROM (SELECT DISTINCT "topic", "partition", "offset", "timestamp",
                   decode("key") AS symbol, decode(value) AS v
            FROM ticker_topic WHERE "topic" = 'stock-ticker')
    )
  )
  WHERE deleted OR j IS NOT NULL
)
WHERE deleted OR price_raw IS NULL OR price IS NOT NULL
