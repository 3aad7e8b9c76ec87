SELECT 'patterns' AS sink, "partition", "offset", zipCode, itemPurchased AS item,
       purchaseDate AS date, amount, NULL::VARCHAR AS customerId, NULL::DOUBLE AS purchaseTotal,
       NULL::BIGINT AS totalRewardPoints, NULL::INTEGER AS currentRewardPoints,
       NULL::INTEGER AS daysFromLastPurchase
FROM masked_purchases
UNION ALL
SELECT 'rewards', "partition", "offset", NULL, NULL, NULL, NULL, reward_name, amount,
       CAST(points AS BIGINT), points, 0
FROM masked_purchases
