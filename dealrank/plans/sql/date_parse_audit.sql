-- date text rule: stripped, then ISO date, d.m.Y, m/d/Y or ISO with a time; anything else is NULL
SELECT 'deals' AS table_name, 'announced_date' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE announced_date IS NULL OR regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS n_null,
       CAST(count(d) AS BIGINT) AS n_parsed,
       CAST(count(*) - count(*) FILTER (WHERE announced_date IS NULL OR regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') - count(d) AS BIGINT) AS n_failed,
       min(d) AS min_date, max(d) AS max_date
FROM (SELECT announced_date, CAST(coalesce(
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(announced_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS d FROM deals)
UNION ALL
SELECT 'deals' AS table_name, 'completed_date' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE completed_date IS NULL OR regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS n_null,
       CAST(count(d) AS BIGINT) AS n_parsed,
       CAST(count(*) - count(*) FILTER (WHERE completed_date IS NULL OR regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') - count(d) AS BIGINT) AS n_failed,
       min(d) AS min_date, max(d) AS max_date
FROM (SELECT completed_date, CAST(coalesce(
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(completed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS d FROM deals)
UNION ALL
SELECT 'board_changes' AS table_name, 'appointed_date' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE appointed_date IS NULL OR regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS n_null,
       CAST(count(d) AS BIGINT) AS n_parsed,
       CAST(count(*) - count(*) FILTER (WHERE appointed_date IS NULL OR regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') - count(d) AS BIGINT) AS n_failed,
       min(d) AS min_date, max(d) AS max_date
FROM (SELECT appointed_date, CAST(coalesce(
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(appointed_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS d FROM board_changes)
UNION ALL
SELECT 'board_changes' AS table_name, 'resigned_date' AS column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE resigned_date IS NULL OR regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') AS BIGINT) AS n_null,
       CAST(count(d) AS BIGINT) AS n_parsed,
       CAST(count(*) - count(*) FILTER (WHERE resigned_date IS NULL OR regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '') - count(d) AS BIGINT) AS n_failed,
       min(d) AS min_date, max(d) AS max_date
FROM (SELECT resigned_date, CAST(coalesce(
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%d.%m.%Y'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%m/%d/%Y'),
        try_strptime(regexp_replace(resigned_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS d FROM board_changes)
