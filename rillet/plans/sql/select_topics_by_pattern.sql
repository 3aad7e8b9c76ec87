SELECT "topic", "partition", "offset", "key", value
FROM text_records WHERE regexp_full_match("topic", '(src|console)-.*')
