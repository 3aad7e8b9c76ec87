SELECT t."partition", t."offset", t.symbol, t.shares, t.sharePrice, c.name AS companyName
FROM (SELECT * FROM trade_records WHERE status = 'ok') t
LEFT JOIN companies c ON upper(c.symbol) = t.symbol
