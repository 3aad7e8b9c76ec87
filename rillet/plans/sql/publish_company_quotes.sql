SELECT t.topic, upper(symbol) AS "key", CAST(printf('%.2f', price) AS DOUBLE) AS price
FROM companies, (VALUES ('stock-ticker-table'), ('stock-ticker-stream')) AS t(topic)
