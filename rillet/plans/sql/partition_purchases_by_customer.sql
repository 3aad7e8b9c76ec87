-- Signed 32-bit string hash (h = 31*h + code unit), target = hash mod 4 made non-negative.
SELECT "partition", "offset", customerId, hash, CAST(((hash % 4) + 4) % 4 AS INTEGER) AS target
FROM (
  SELECT "partition", "offset", customerId,
         CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS hash
  FROM (
    SELECT "partition", "offset", customerId,
           CASE WHEN customerId = '' THEN 0
                ELSE list_reduce(list_transform(string_split(customerId, ''), lambda x: unicode(x)::BIGINT),
                                 lambda h, x: (h * 31 + x) % 4294967296, 0::BIGINT) END AS u
    FROM masked_purchases WHERE customerId IS NOT NULL
  )
)
