SELECT industry, CAST(sum(shares) AS BIGINT) AS shares
FROM trade_records WHERE status = 'ok' GROUP BY industry
