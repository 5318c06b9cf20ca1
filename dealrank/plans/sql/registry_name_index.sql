WITH keyed AS (
    SELECT orgnr, row_no,
           lower(regexp_replace(regexp_replace(coalesce(name, ''), '[\s\p{Z}]*\([^)]*\)', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               AS name_key
    FROM registry
)
SELECT name_key, arg_min(orgnr, row_no) AS orgnr, CAST(count(*) AS BIGINT) AS n_entities
FROM keyed WHERE name_key <> '' GROUP BY name_key
