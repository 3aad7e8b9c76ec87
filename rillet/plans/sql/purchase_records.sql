-- Decoded purchase records of topic 'transactions', one row per record id,
-- with status: empty, invalid, null_card or ok. Dates are UTC wall time.
SELECT "topic", "partition", "offset", "timestamp", firstName, lastName, customerId,
       creditCardNumber, itemPurchased, department, employeeId,
       CASE WHEN status = 'ok' THEN coalesce(quantity, 0) END AS quantity,
       CASE WHEN status = 'ok' THEN coalesce(price, 0.0) END AS price,
       purchaseDate, zipCode, storeId, status
FROM (
  SELECT *,
         CASE WHEN v IS NULL OR trim(v) IN ('', 'null') THEN 'empty'
              WHEN j IS NULL THEN 'invalid'
              WHEN (quantity_raw IS NOT NULL AND quantity IS NULL)
                OR (price_raw IS NOT NULL AND price IS NULL)
                OR (date_raw IS NOT NULL AND purchaseDate IS NULL) THEN 'invalid'
              WHEN creditCardNumber IS NULL THEN 'null_card'
              ELSE 'ok' END AS status
  FROM (
    SELECT *,
           json_extract_string(j, '$.firstName') AS firstName,
           json_extract_string(j, '$.lastName') AS lastName,
           json_extract_string(j, '$.customerId') AS customerId,
           json_extract_string(j, '$.creditCardNumber') AS creditCardNumber,
           json_extract_string(j, '$.itemPurchased') AS itemPurchased,
           json_extract_string(j, '$.department') AS department,
           json_extract_string(j, '$.employeeId') AS employeeId,
           json_extract_string(j, '$.zipCode') AS zipCode,
           json_extract_string(j, '$.storeId') AS storeId,
           CASE WHEN try_cast(quantity_raw AS DOUBLE) = floor(try_cast(quantity_raw AS DOUBLE))
                 AND try_cast(quantity_raw AS DOUBLE) BETWEEN -2147483648 AND 2147483647
                THEN CAST(try_cast(quantity_raw AS DOUBLE) AS INTEGER) END AS quantity,
           try_cast(price_raw AS DOUBLE) AS price,
           try_strptime(regexp_replace(replace(replace(date_raw, chr(8239), ' '), chr(160), ' '),
                                       '^(\s*\S+ \d+, \d+),', '\1'),
                        '%b %-d, %Y %-I:%M:%S %p') AS purchaseDate
    FROM (
      SELECT *,
             json_extract_string(j, '$.quantity') AS quantity_raw,
             json_extract_string(j, '$.price') AS price_raw,
             json_extract_string(j, '$.purchaseDate') AS date_raw
      FROM (
        SELECT "topic", "partition", "offset", "timestamp", v,
               CASE WHEN v IS NOT NULL AND trim(v) NOT IN ('', 'null') AND json_valid(v)
                         AND json_type(v) = 'OBJECT' THEN v END AS j
        FROM (SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode(value) AS v
              FROM purchase_topic WHERE "topic" = 'transactions')
      )
    )
  )
)
