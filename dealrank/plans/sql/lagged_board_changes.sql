WITH master AS (
    -- first row per non-NULL orgnr by row_no
    SELECT * FROM companies WHERE orgnr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orgnr ORDER BY row_no) = 1
),
years AS (SELECT orgnr, y.year FROM master, range(2014, 2025) y(year)),
appointed AS (
    SELECT orgnr, CAST(coalesce(
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS d FROM board_changes
),
counts AS (
    SELECT orgnr, CAST(year(d) AS INTEGER) AS appointed_year, count(*) AS n
    FROM appointed WHERE orgnr IS NOT NULL AND d IS NOT NULL GROUP BY ALL
)
SELECT y.orgnr, CAST(y.year AS INTEGER) AS year, CAST(coalesce(c.n, 0) AS BIGINT) AS board_changes_last_year
FROM years y LEFT JOIN counts c ON c.orgnr = y.orgnr AND c.appointed_year = y.year - 1
