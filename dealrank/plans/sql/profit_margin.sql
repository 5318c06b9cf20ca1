WITH master AS (
    -- first row per non-NULL orgnr by row_no
    SELECT * FROM companies WHERE orgnr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY orgnr ORDER BY row_no) = 1
),
wide AS (SELECT orgnr, COLUMNS('^(revenue|operating_result|cogs|payroll|depreciation|other_opex|total_opex)_[0-9]{4}$') FROM master),
cells AS (
    SELECT * FROM wide UNPIVOT INCLUDE NULLS (v FOR header IN (COLUMNS(* EXCLUDE (orgnr))))
),
panel AS (
    SELECT orgnr,
        CAST(regexp_extract(header, '_([0-9]{4})$', 1) AS INTEGER) AS year,
        max(CASE WHEN metric = 'revenue' AND NOT isnan(v) THEN v END) AS revenue,
        max(CASE WHEN metric = 'operating_result' AND NOT isnan(v) THEN v END) AS operating_result,
        max(CASE WHEN metric = 'cogs' AND NOT isnan(v) THEN v END) AS cogs,
        max(CASE WHEN metric = 'payroll' AND NOT isnan(v) THEN v END) AS payroll,
        max(CASE WHEN metric = 'depreciation' AND NOT isnan(v) THEN v END) AS depreciation,
        max(CASE WHEN metric = 'other_opex' AND NOT isnan(v) THEN v END) AS other_opex,
        max(CASE WHEN metric = 'total_opex' AND NOT isnan(v) THEN v END) AS total_opex
    FROM (SELECT orgnr, header, v, regexp_extract(header, '^(.*)_[0-9]{4}$', 1) AS metric FROM cells)
    GROUP BY orgnr, year
)
SELECT orgnr, year,
       CASE WHEN operating_result IS NULL OR revenue IS NULL OR revenue = 0 THEN 0.0
            ELSE operating_result / revenue * 100 END AS profit_margin
FROM panel
