-- industry codes of the training years (stripped, NULL excluded), numbered in text order
WITH train AS (
    SELECT DISTINCT ON (orgnr, year) regexp_replace(nace, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS nace
    FROM deal_training WHERE year < 2021
)
SELECT nace, CAST(row_number() OVER (ORDER BY nace) - 1 AS INTEGER) AS position,
       CAST(count(*) AS BIGINT) AS n_train_rows
FROM train WHERE nace IS NOT NULL
GROUP BY nace
