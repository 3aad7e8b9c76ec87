SELECT "topic", "partition", "offset", "key", value
FROM text_records WHERE "topic" IN ('YellingAppInput', 'console-lines')
