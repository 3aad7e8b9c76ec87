SELECT t.topic, "partition", "offset", parts[1] AS "key", parts[2] AS value
FROM (SELECT *, string_split(regexp_replace(value, ':+$', ''), ':') AS parts
      FROM text_records WHERE "topic" = 'console-lines' AND value IS NOT NULL) l,
     (VALUES ('kv-left'), ('kv-right')) AS t(topic)
WHERE len(parts) >= 2
