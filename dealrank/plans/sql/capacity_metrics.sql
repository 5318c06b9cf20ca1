WITH rows AS (
    -- test company-years (year >= 2021), one per (orgnr, year), with a whole-number score
    SELECT DISTINCT ON (orgnr, year)
        orgnr, company_name, year, deal_next_year AS label,
        CASE WHEN isfinite(revenue_yoy) THEN round(revenue_yoy) ELSE 0.0 END AS score
    FROM deal_training
    WHERE year >= 2021
),
totals AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM rows),
ranked AS (SELECT score, row_number() OVER (ORDER BY score DESC) AS rn FROM rows),
cut AS (SELECT score AS threshold FROM ranked, totals WHERE rn = least(500, n)),
chosen AS (
    SELECT count(*) AS selected, count(*) FILTER (WHERE label = 1) AS captured
    FROM rows, cut WHERE score >= threshold
)
SELECT 500 AS k, threshold, CAST(selected AS BIGINT) AS selected, CAST(captured AS BIGINT) AS captured,
       coalesce(captured / nullif(selected, 0), 0.0) AS precision,
       CASE WHEN pos = 0 THEN 0.0 ELSE captured / pos END AS recall,
       CAST(pos AS BIGINT) AS n_positive
FROM cut, chosen, totals
