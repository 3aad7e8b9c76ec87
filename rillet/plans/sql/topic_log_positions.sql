SELECT "topic", "partition", min("offset") AS beginOffset, max("offset") + 1 AS endOffset,
       count(DISTINCT "offset") AS records, max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies, max("timestamp") AS lastTimestamp
FROM (SELECT * FROM purchase_topic UNION ALL BY NAME SELECT * FROM ticker_topic UNION ALL BY NAME
      SELECT * FROM trade_topic UNION ALL BY NAME SELECT * FROM text_topic UNION ALL BY NAME
      SELECT * FROM click_topic UNION ALL BY NAME SELECT * FROM news_topic)
GROUP BY "topic", "partition"
