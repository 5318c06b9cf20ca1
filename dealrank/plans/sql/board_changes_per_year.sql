-- appointments per (orgnr as written, appointment year); dates parsed ISO, d.m.Y, m/d/Y, ISO with time
WITH parsed AS (
    SELECT orgnr, CAST(coalesce(
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS appointed FROM board_changes
)
SELECT orgnr, CAST(year(appointed) AS INTEGER) AS appointed_year, CAST(count(*) AS BIGINT) AS n_changes
FROM parsed WHERE orgnr IS NOT NULL AND appointed IS NOT NULL
GROUP BY orgnr, year(appointed)
