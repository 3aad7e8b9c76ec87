-- Full case mapping: characters whose upper case is longer are mapped first
-- (sharp s, n preceded by apostrophe, ff and fi ligatures, alpha with ypogegrammeni).
SELECT "partition", "offset",
       upper(replace(replace(replace(replace(replace(replace(value,
             'ß', 'SS'), 'ŉ', 'ʼN'), 'ﬀ', 'FF'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ᾳ', 'ΑΙ')) AS value
FROM text_records WHERE "topic" = 'YellingAppInput'
