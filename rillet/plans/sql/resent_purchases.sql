SELECT "partition", "offset", first."partition" AS firstPartition, first."offset" AS firstOffset,
       reward_name AS customerId, points AS currentRewardPoints
FROM (
  SELECT m.*, v.value, arg_min({'partition': m."partition", 'offset': m."offset"},
                               (m."timestamp", m."partition", m."offset")) OVER (PARTITION BY v.value) AS first
  FROM masked_purchases m
  JOIN (SELECT DISTINCT "partition", "offset", value FROM purchase_topic WHERE "topic" = 'transactions') v
    ON m."partition" = v."partition" AND m."offset" = v."offset"
)
WHERE ("partition", "offset") <> (first."partition", first."offset")
