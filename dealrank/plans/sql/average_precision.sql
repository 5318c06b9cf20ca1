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
total AS (SELECT count(*) FILTER (WHERE label = 1) AS p FROM rows),
curve AS (
    SELECT score AS threshold,
           sum(pos) OVER (ORDER BY score DESC) AS tp,
           sum(neg) OVER (ORDER BY score DESC) AS fp
    FROM per_score
),
pr AS (
    SELECT threshold, tp, fp, tp / (tp + fp) AS precision,
           CASE WHEN p = 0 THEN 1.0 ELSE tp / p END AS recall
    FROM curve, total
),
steps AS (
    SELECT (recall - coalesce(lag(recall) OVER (ORDER BY threshold DESC), 0)) * precision AS a FROM pr
)
SELECT CASE WHEN (SELECT p FROM total) = 0 THEN NULL ELSE sum(a) END AS average_precision FROM steps
