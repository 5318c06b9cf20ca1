WITH rows AS (
    -- test company-years (year >= 2021), one per (orgnr, year), with a whole-number score
    SELECT DISTINCT ON (orgnr, year)
        orgnr, company_name, year, deal_next_year AS label,
        CASE WHEN isfinite(revenue_yoy) THEN round(revenue_yoy) ELSE 0.0 END AS score
    FROM deal_training
    WHERE year >= 2021
),
per_score AS (
    SELECT score,
           count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM rows GROUP BY score
),
below AS (
    SELECT pos, neg,
           coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM per_score
)
SELECT
    CAST((SELECT count(*) FROM rows) AS BIGINT) AS n_rows,
    CAST(coalesce(sum(pos), 0) AS BIGINT) AS n_positive,
    CASE WHEN coalesce(sum(pos), 0) = 0 OR coalesce(sum(neg), 0) = 0 THEN NULL
         ELSE sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM below
