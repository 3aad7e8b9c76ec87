-- printf rounds the exact binary value half to even.
SELECT upper(symbol) AS symbol, CAST(printf('%.2f', price) AS DOUBLE) AS price FROM companies
