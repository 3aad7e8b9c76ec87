SELECT c."partition" AS coffee_partition, c."offset" AS coffee_offset,
       e."partition" AS electronics_partition, e."offset" AS electronics_offset,
       coalesce(c.customerId, e.customerId) AS customerId,
       list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
       coalesce(c.price, 0.0) + coalesce(e.price, 0.0) AS totalAmount,
       c.purchaseDate AS firstPurchaseTime, e.purchaseDate AS secondPurchaseTime
FROM (SELECT * FROM masked_purchases WHERE branch = 'coffee' AND customerId IS NOT NULL) c
FULL JOIN (SELECT * FROM masked_purchases WHERE branch = 'electronics' AND customerId IS NOT NULL) e
  ON c.customerId = e.customerId
 AND e.purchaseDate BETWEEN c.purchaseDate - INTERVAL 20 MINUTE AND c.purchaseDate + INTERVAL 20 MINUTE
