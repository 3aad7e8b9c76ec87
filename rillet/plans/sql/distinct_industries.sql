SELECT DISTINCT industry FROM companies
