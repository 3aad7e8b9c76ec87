SELECT upper(symbol) AS symbol, name FROM companies
