WITH master AS (
    SELECT * FROM companies WHERE orgnr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orgnr ORDER BY row_no) = 1
),
keyed AS (
    SELECT orgnr, row_no, regexp_replace(company_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company_name, lower(regexp_replace(regexp_replace(company_name, '[^\p{L}\p{N}]', ' ', 'g'), '^ +| +$', '', 'g')) AS company_key
    FROM master
),
company_keys AS (
    SELECT company_key, count(*) AS n_companies, arg_min(orgnr, row_no) AS first_orgnr,
           arg_min(company_name, row_no) AS first_name
    FROM keyed WHERE company_key IS NOT NULL AND company_key <> ''
    GROUP BY company_key
)
SELECT k.company_key, CAST(k.n_companies AS BIGINT) AS n_companies,
       (SELECT list(orgnr ORDER BY row_no) FROM keyed x WHERE x.company_key = k.company_key) AS orgnrs,
       k.first_name
FROM company_keys k WHERE k.n_companies >= 2
