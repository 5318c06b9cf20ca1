-- date text rule: stripped, then ISO date, d.m.Y, m/d/Y or ISO with a time; anything else is NULL
WITH parsed AS (
    SELECT src_file, src_row, regexp_replace(target_company, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS target_company,
    CAST(coalesce(
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS announced,
    CAST(coalesce(
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS completed
    FROM deals
)
SELECT src_file, src_row, target_company, announced, completed,
       coalesce(announced, completed) AS deal_date,
       CAST(year(coalesce(announced, completed)) AS INTEGER) AS deal_year
FROM parsed
WHERE coalesce(announced, completed) IS NOT NULL
