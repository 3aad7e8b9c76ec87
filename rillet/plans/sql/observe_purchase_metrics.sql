SELECT count(*)::BIGINT AS records,
       count(*) FILTER (WHERE status = 'empty')::BIGINT AS empty,
       count(*) FILTER (WHERE status = 'invalid')::BIGINT AS invalid,
       count(*) FILTER (WHERE status = 'null_card')::BIGINT AS null_card,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS purchases
FROM purchase_records
