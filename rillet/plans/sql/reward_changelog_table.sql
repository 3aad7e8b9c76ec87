SELECT reward_name AS customerId, CAST(sum(points) AS BIGINT) AS totalRewardPoints, count(*)::BIGINT AS purchases,
       arg_max("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_max("offset", ("timestamp", "partition", "offset")) AS "offset"
FROM masked_purchases GROUP BY reward_name
