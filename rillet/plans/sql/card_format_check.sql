SELECT "partition", "offset",
       coalesce(regexp_full_match(creditCardNumber, '[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}'), false) AS valid
FROM purchase_records WHERE status IN ('ok', 'null_card')
