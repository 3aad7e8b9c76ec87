SELECT c."partition" AS coffee_partition, c."offset" AS coffee_offset,
       e."partition" AS electronics_partition, e."offset" AS electronics_offset,
       c.customerId, list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
       c.price + e.price AS totalAmount, c.purchaseDate AS firstPurchaseTime,
       e.purchaseDate AS secondPurchaseTime
FROM masked_purchases c JOIN masked_purchases e
  ON c.branch = 'coffee' AND e.branch = 'electronics' AND c.customerId = e.customerId
 AND e.purchaseDate BETWEEN c.purchaseDate - INTERVAL 20 MINUTE AND c.purchaseDate + INTERVAL 20 MINUTE
