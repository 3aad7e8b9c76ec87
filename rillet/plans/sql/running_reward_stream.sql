SELECT 'patterns4' AS sink, "partition", "offset", zipCode, itemPurchased AS item,
       purchaseDate AS date, amount, NULL::VARCHAR AS customerId, NULL::DOUBLE AS purchaseTotal,
       NULL::BIGINT AS totalRewardPoints, NULL::INTEGER AS currentRewardPoints,
       NULL::INTEGER AS daysFromLastPurchase
FROM masked_purchases
UNION ALL
SELECT 'rewards4', "partition", "offset", NULL, NULL, NULL, NULL, reward_name, amount,
       CAST(sum(points) OVER (PARTITION BY reward_name ORDER BY "timestamp", "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT),
       points, 0
FROM masked_purchases
