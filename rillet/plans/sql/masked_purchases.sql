-- Valid purchases with the card masked: split on '-' dropping trailing empty
-- parts; fewer than four parts give 'xxxx', else 'xxxx-xxxx-xxxx-' + part 4.
SELECT "topic", "partition", "offset", "timestamp", firstName, lastName, customerId,
       CASE WHEN len(string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')) < 4 THEN 'xxxx'
            ELSE 'xxxx-xxxx-xxxx-' || string_split(regexp_replace(creditCardNumber, '-+$', ''), '-')[4]
       END AS creditCardNumber,
       itemPurchased, department, employeeId, quantity, price, purchaseDate, zipCode, storeId,
       coalesce(lastName, 'null') || ',' || coalesce(firstName, 'null') AS reward_name,
       price * quantity AS amount,
       CASE WHEN isnan(price * quantity) THEN 0
            ELSE CAST(trunc(greatest(least(price * quantity, 2147483647), -2147483648)) AS INTEGER)
       END AS points,
       CASE WHEN lower(translate(department, 'ıſKİ', 'iski')) = 'coffee' THEN 'coffee'
            WHEN lower(translate(department, 'ıſKİ', 'iski')) = 'electronics' THEN 'electronics'
       END AS branch
FROM purchase_records
WHERE status = 'ok'
