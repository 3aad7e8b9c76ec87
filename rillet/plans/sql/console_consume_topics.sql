SELECT "topic", "partition", "offset",
       'TypedConsoleConsumer: key = ' || coalesce("key", 'null') || ' value = ' || coalesce(value, 'null')
       || ' with offset = ' || CAST("offset" AS VARCHAR) || ' partition = ' || CAST("partition" AS VARCHAR) AS line
FROM text_records WHERE "topic" IN ('YellingAppInput', 'console-lines')
