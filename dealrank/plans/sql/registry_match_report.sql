WITH keyed AS (
    SELECT lower(regexp_replace(regexp_replace(coalesce(name, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               AS name_key
    FROM registry
),
idx AS (SELECT name_key, count(*) AS n_entities FROM keyed WHERE name_key <> '' GROUP BY name_key),
deal_keys AS (
    SELECT lower(regexp_replace(regexp_replace(coalesce(target_company, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'),
                                '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k
    FROM deals
),
j AS (SELECT d.k, i.n_entities FROM deal_keys d LEFT JOIN idx i ON i.name_key = d.k)
SELECT CAST(count(*) AS BIGINT) AS n_deals,
       CAST(count(n_entities) AS BIGINT) AS n_deals_matched,
       CAST(count(DISTINCT CASE WHEN k <> '' THEN k END) AS BIGINT) AS n_keys,
       CAST(count(DISTINCT CASE WHEN n_entities IS NOT NULL THEN k END) AS BIGINT) AS n_keys_matched,
       CAST(count(DISTINCT CASE WHEN n_entities >= 2 THEN k END) AS BIGINT) AS n_keys_shared,
       coalesce(count(n_entities) / nullif(count(*), 0), 0.0) AS match_share
FROM j
