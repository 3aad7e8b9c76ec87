SELECT CAST(purchaseDate AS DATE) AS day, zipCode, itemPurchased AS item, count(*)::BIGINT AS purchases,
       sum(amount) AS amount
FROM masked_purchases GROUP BY ALL
