-- Records of the text log, one row per record id, key and value as text.
SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("key") AS "key",
       decode(value) AS value
FROM text_topic
