WITH rows AS (
    -- test company-years (year >= 2021), one per (orgnr, year), with a whole-number score
    SELECT DISTINCT ON (orgnr, year)
        orgnr, company_name, year, deal_next_year AS label,
        CASE WHEN isfinite(revenue_yoy) THEN round(revenue_yoy) ELSE 0.0 END AS score
    FROM deal_training
    WHERE year >= 2021
),
cells AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
predicted AS (SELECT label, CASE WHEN score >= 50 THEN 1 ELSE 0 END AS pred FROM rows)
SELECT c.actual, c.predicted, CAST(count(r.label) AS BIGINT) AS n
FROM cells c LEFT JOIN predicted r ON r.label = c.actual AND r.pred = c.predicted
GROUP BY c.actual, c.predicted
