-- Visits: purchases of one customer in one store without a pause of over 20 minutes.
SELECT customerId, storeId, min(purchaseDate) AS visitStart, max(purchaseDate) AS visitEnd, count(*) AS purchases,
       sum(price * quantity) AS amount
FROM visit_purchases GROUP BY customerId, storeId, visit
