WITH flagged AS (
  SELECT *, coalesce(purchaseDate < max(purchaseDate) OVER (
                       ORDER BY "timestamp", "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR, false) AS late
  FROM masked_purchases
),
correlated AS (
  SELECT c."partition" AS coffee_partition, c."offset" AS coffee_offset,
         e."partition" AS electronics_partition, e."offset" AS electronics_offset,
         coalesce(c.customerId, e.customerId) AS "key",
         list_filter([c.itemPurchased, e.itemPurchased], lambda x: x IS NOT NULL) AS itemsPurchased,
         coalesce(c.price, 0.0) + coalesce(e.price, 0.0) AS totalAmount,
         strftime(c.purchaseDate, '%b %-d, %Y %-I:%M:%S %p') AS firstPurchaseTime,
         strftime(e.purchaseDate, '%b %-d, %Y %-I:%M:%S %p') AS secondPurchaseTime
  FROM (SELECT * FROM flagged WHERE branch = 'coffee' AND customerId IS NOT NULL) c
  FULL JOIN (SELECT * FROM flagged WHERE branch = 'electronics' AND customerId IS NOT NULL) e
    ON c.customerId = e.customerId AND NOT c.late AND NOT e.late
   AND e.purchaseDate BETWEEN c.purchaseDate - INTERVAL 20 MINUTE AND c.purchaseDate + INTERVAL 20 MINUTE
)
SELECT 'full' AS output, * FROM correlated
UNION ALL
SELECT 'left', * FROM correlated WHERE coffee_partition IS NOT NULL
