-- yearly metric columns of the companies table; the leftmost column wins a (metric, year)
WITH cols AS (
    SELECT column_name, CAST(ordinal_position - 1 AS INTEGER) AS position,
           regexp_extract(column_name, '^(.*)_([0-9]{4})$', 1) AS metric,
           regexp_extract(column_name, '^(.*)_([0-9]{4})$', 2) AS year_text
    FROM information_schema.columns WHERE table_name = 'companies'
)
SELECT metric, CAST(year_text AS INTEGER) AS year, column_name, position
FROM cols
WHERE metric IN ('revenue', 'operating_result', 'cogs', 'payroll', 'depreciation', 'other_opex', 'total_opex')
QUALIFY row_number() OVER (PARTITION BY metric, year_text ORDER BY position) = 1
