-- Purchases in stores, numbered by visit.
SELECT *, sum(begins) OVER (PARTITION BY customerId, storeId ORDER BY purchaseDate, "partition", "offset"
                            ROWS UNBOUNDED PRECEDING) AS visit
FROM (SELECT *, CASE WHEN purchaseDate - lag(purchaseDate) OVER (PARTITION BY customerId, storeId
                          ORDER BY purchaseDate, "partition", "offset") <= INTERVAL 20 MINUTE THEN 0 ELSE 1 END AS begins
      FROM masked_purchases
      WHERE customerId IS NOT NULL AND storeId IS NOT NULL AND purchaseDate IS NOT NULL)
