-- date text rule: stripped, then ISO date, d.m.Y, m/d/Y or ISO with a time; anything else is NULL
WITH parsed AS (
    SELECT announcement_id, orgnr, regexp_replace(company_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS company_name, role,
    CAST(coalesce(
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS appointed,
    CAST(coalesce(
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS resigned,
    registered_at
    FROM board_changes
)
SELECT announcement_id, orgnr, company_name, role, appointed, resigned,
       CAST(year(appointed) AS INTEGER) AS appointed_year, registered_at
FROM parsed
