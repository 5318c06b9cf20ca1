WITH train AS (
    SELECT DISTINCT ON (orgnr, year) deal_next_year FROM deal_training WHERE year < 2021
),
c AS (
    SELECT count(*) AS n_train,
           count(*) FILTER (WHERE deal_next_year = 1) AS n_positive,
           count(*) FILTER (WHERE deal_next_year IS DISTINCT FROM 1) AS n_negative
    FROM train
)
SELECT CAST(n_train AS BIGINT) AS n_train, CAST(n_positive AS BIGINT) AS n_positive,
       CAST(n_negative AS BIGINT) AS n_negative,
       n_train / nullif(2 * n_negative, 0) AS weight_negative,
       n_train / nullif(2 * n_positive, 0) AS weight_positive,
       n_negative / greatest(1, n_positive) AS scale_pos_weight
FROM c
