SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE orgnr IS NULL) AS BIGINT) AS n_null_key,
       CAST(count(DISTINCT orgnr) AS BIGINT) AS n_distinct_keys,
       CAST(count(*) - count(*) FILTER (WHERE orgnr IS NULL) - count(DISTINCT orgnr) AS BIGINT) AS n_repeated
FROM companies
UNION ALL
SELECT 'deals', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE target_company IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT target_company, announced_date, completed_date, acquirer
                                   FROM deals WHERE target_company IS NOT NULL)) AS BIGINT),
       CAST(count(*) - count(*) FILTER (WHERE target_company IS NULL)
            - (SELECT count(*) FROM (SELECT DISTINCT target_company, announced_date, completed_date, acquirer
                                     FROM deals WHERE target_company IS NOT NULL)) AS BIGINT)
FROM deals
UNION ALL
SELECT 'board_changes', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE announcement_id IS NULL) AS BIGINT),
       CAST(count(DISTINCT announcement_id) AS BIGINT),
       CAST(count(*) - count(*) FILTER (WHERE announcement_id IS NULL) - count(DISTINCT announcement_id) AS BIGINT)
FROM board_changes
UNION ALL
SELECT 'registry', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE orgnr IS NULL) AS BIGINT),
       CAST(count(DISTINCT orgnr) AS BIGINT),
       CAST(count(*) - count(*) FILTER (WHERE orgnr IS NULL) - count(DISTINCT orgnr) AS BIGINT)
FROM registry
