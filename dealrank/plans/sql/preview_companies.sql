SELECT row_no, orgnr, company_name, nace FROM companies ORDER BY row_no LIMIT 5
