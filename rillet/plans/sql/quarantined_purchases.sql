SELECT q."partition", q."offset", q.status AS reason, r.v AS value
FROM purchase_records q
JOIN (SELECT DISTINCT "topic", "partition", "offset", decode(value) AS v
      FROM purchase_topic WHERE "topic" = 'transactions') r
  ON q."topic" = r."topic" AND q."partition" = r."partition" AND q."offset" = r."offset"
WHERE q.status IN ('invalid', 'null_card')
