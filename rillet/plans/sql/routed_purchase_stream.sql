SELECT 'patterns3' AS sink, "partition", "offset", NULL::BIGINT AS "key" FROM masked_purchases
UNION ALL
SELECT 'rewards3', "partition", "offset", NULL FROM masked_purchases
UNION ALL
SELECT 'ccmasked3', "partition", "offset", epoch_ms(purchaseDate)
FROM masked_purchases WHERE price > 5.0 AND NOT isnan(price) AND purchaseDate IS NOT NULL
UNION ALL
SELECT branch || '3', "partition", "offset", NULL FROM masked_purchases WHERE branch IS NOT NULL
