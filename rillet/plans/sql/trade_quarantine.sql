SELECT t."topic", t."partition", t."offset", t."key", r.v AS value
FROM trade_records t
JOIN (SELECT DISTINCT "topic", "partition", "offset", decode(value) AS v FROM trade_topic) r
  ON t."topic" = r."topic" AND t."partition" = r."partition" AND t."offset" = r."offset"
WHERE t.status = 'invalid'
