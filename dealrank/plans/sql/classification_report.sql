WITH rows AS (
    -- test company-years (year >= 2021), one per (orgnr, year), with a whole-number score
    SELECT DISTINCT ON (orgnr, year)
        orgnr, company_name, year, deal_next_year AS label,
        CASE WHEN isfinite(revenue_yoy) THEN round(revenue_yoy) ELSE 0.0 END AS score
    FROM deal_training
    WHERE year >= 2021
),
m AS (
    SELECT count(*) FILTER (WHERE label = 0 AND score < 50) AS c00,
           count(*) FILTER (WHERE label = 0 AND score >= 50) AS c01,
           count(*) FILTER (WHERE label = 1 AND score < 50) AS c10,
           count(*) FILTER (WHERE label = 1 AND score >= 50) AS c11,
           count(*) AS n
    FROM rows
),
pr AS (
    SELECT '0' AS class,
           coalesce(c00 / nullif(c00 + c10, 0), 0.0) AS p, coalesce(c00 / nullif(c00 + c01, 0), 0.0) AS r,
           c00 + c01 AS support, n FROM m
    UNION ALL
    SELECT '1',
           coalesce(c11 / nullif(c11 + c01, 0), 0.0), coalesce(c11 / nullif(c11 + c10, 0), 0.0),
           c10 + c11, n FROM m
),
cls AS (SELECT class, p, r, coalesce(2 * p * r / nullif(p + r, 0), 0.0) AS f1, support, n FROM pr)
SELECT class, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM cls
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f1), CAST(max(n) AS BIGINT) FROM cls
UNION ALL
SELECT 'weighted avg',
       coalesce(sum(p * support) / nullif(max(n), 0), 0.0), coalesce(sum(r * support) / nullif(max(n), 0), 0.0),
       coalesce(sum(f1 * support) / nullif(max(n), 0), 0.0), CAST(max(n) AS BIGINT) FROM cls
UNION ALL
SELECT 'accuracy', a, a, a, CAST(n AS BIGINT)
FROM (SELECT coalesce((c00 + c11) / nullif(n, 0), 0.0) AS a, n FROM m)
