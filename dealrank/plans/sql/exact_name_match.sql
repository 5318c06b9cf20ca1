WITH dated AS (
    -- dated deals: announced date, else completed date, must parse
    SELECT src_file, src_row, regexp_replace(target_company, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS target_company
    FROM deals
    WHERE coalesce(CAST(coalesce(
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE), CAST(coalesce(
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE)) IS NOT NULL
),
master AS (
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
),
targets AS (SELECT DISTINCT target_company FROM dated WHERE target_company IS NOT NULL)
SELECT t.target_company, k.company_key,
       CASE WHEN k.n_companies >= 2 THEN NULL ELSE k.first_orgnr END AS orgnr,
       k.n_companies >= 2 AS ambiguous
FROM targets t JOIN company_keys k ON k.company_key = lower(regexp_replace(regexp_replace(t.target_company, '[^\p{L}\p{N}]', ' ', 'g'), '^ +| +$', '', 'g'))
