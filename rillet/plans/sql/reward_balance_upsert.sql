SELECT reward_name AS customerId, CAST(sum(points) AS BIGINT) AS totalRewardPoints,
       count(*)::BIGINT AS purchases
FROM masked_purchases GROUP BY reward_name
