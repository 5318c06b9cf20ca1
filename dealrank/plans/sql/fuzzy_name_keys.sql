-- every non-letter, non-digit becomes a space; outer spaces trimmed; lower-case
SELECT row_no, company_name,
       lower(regexp_replace(regexp_replace(company_name, '[^\p{L}\p{N}]', ' ', 'g'), '^ +| +$', '', 'g'))
           AS fuzzy_key
FROM companies
