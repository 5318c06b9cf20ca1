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
),
lagged AS (
    SELECT *,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(revenue) OVER w END AS p_revenue,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(operating_result) OVER w END AS p_operating_result,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(cogs) OVER w END AS p_cogs,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(payroll) OVER w END AS p_payroll,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(depreciation) OVER w END AS p_depreciation,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(other_opex) OVER w END AS p_other_opex,
           CASE WHEN lag(year) OVER w = year - 1 THEN lag(total_opex) OVER w END AS p_total_opex
    FROM panel
    WINDOW w AS (PARTITION BY orgnr ORDER BY year)
)
SELECT orgnr, year,
       CASE WHEN revenue IS NULL OR p_revenue IS NULL OR p_revenue = 0 THEN 0.0 ELSE (revenue / p_revenue - 1) * 100 END AS revenue_yoy,
       CASE WHEN operating_result IS NULL OR p_operating_result IS NULL OR p_operating_result = 0 THEN 0.0 ELSE (operating_result / p_operating_result - 1) * 100 END AS operating_result_yoy,
       CASE WHEN cogs IS NULL OR p_cogs IS NULL OR p_cogs = 0 THEN 0.0 ELSE (cogs / p_cogs - 1) * 100 END AS cogs_yoy,
       CASE WHEN payroll IS NULL OR p_payroll IS NULL OR p_payroll = 0 THEN 0.0 ELSE (payroll / p_payroll - 1) * 100 END AS payroll_yoy,
       CASE WHEN depreciation IS NULL OR p_depreciation IS NULL OR p_depreciation = 0 THEN 0.0 ELSE (depreciation / p_depreciation - 1) * 100 END AS depreciation_yoy,
       CASE WHEN other_opex IS NULL OR p_other_opex IS NULL OR p_other_opex = 0 THEN 0.0 ELSE (other_opex / p_other_opex - 1) * 100 END AS other_opex_yoy,
       CASE WHEN total_opex IS NULL OR p_total_opex IS NULL OR p_total_opex = 0 THEN 0.0 ELSE (total_opex / p_total_opex - 1) * 100 END AS total_opex_yoy
FROM lagged
