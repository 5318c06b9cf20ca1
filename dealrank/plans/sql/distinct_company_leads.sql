WITH rows AS (
    -- test company-years (year >= 2021), one per (orgnr, year), with a whole-number score
    SELECT DISTINCT ON (orgnr, year)
        orgnr, company_name, year, deal_next_year AS label,
        CASE WHEN isfinite(revenue_yoy) THEN round(revenue_yoy) ELSE 0.0 END AS score
    FROM deal_training
    WHERE year >= 2021
),
best AS (
    SELECT orgnr, company_name, year, score FROM rows
    QUALIFY row_number() OVER (PARTITION BY orgnr ORDER BY score DESC, year) = 1
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY score DESC, orgnr) AS INTEGER) AS rank,
           orgnr, company_name, year, score
    FROM best
)
SELECT * FROM ranked WHERE rank <= 500
