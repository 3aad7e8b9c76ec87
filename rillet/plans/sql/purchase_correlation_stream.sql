-- Purchases with a date; a purchase is late when its date is more than a day
-- before the latest date of all earlier purchases in arrival order, and late
-- purchases form no pair.
WITH dated AS (
  SELECT * FROM masked_purchases WHERE purchaseDate IS NOT NULL
), on_time AS (
  SELECT * FROM (
    SELECT *, max(purchaseDate) OVER (ORDER BY "timestamp", "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM dated
  ) WHERE max_before IS NULL OR purchaseDate >= max_before - INTERVAL 24 HOUR
)
SELECT 'patterns5' AS sink, "partition", "offset", NULL::INTEGER AS partner_partition,
       NULL::BIGINT AS partner_offset
FROM dated
UNION ALL
SELECT 'rewards5', "partition", "offset", NULL, NULL FROM dated
UNION ALL
SELECT branch || '5', "partition", "offset", NULL, NULL FROM dated WHERE branch IS NOT NULL
UNION ALL
SELECT 'joined', c."partition", c."offset", e."partition", e."offset"
FROM on_time c JOIN on_time e
  ON c.branch = 'coffee' AND e.branch = 'electronics' AND c.customerId = e.customerId
 AND e.purchaseDate BETWEEN c.purchaseDate - INTERVAL 20 MINUTE AND c.purchaseDate + INTERVAL 20 MINUTE
