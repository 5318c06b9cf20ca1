-- one row per (orgnr, year); NaN and infinities as NULL; nace stripped and kept as text
SELECT DISTINCT ON (orgnr, year)
    orgnr, company_name, deal_next_year, year,
    CASE WHEN isfinite(board_changes_last_year) THEN board_changes_last_year END AS board_changes_last_year,
    CASE WHEN isfinite(revenue_slog) THEN revenue_slog END AS revenue_slog,
    CASE WHEN isfinite(operating_result_slog) THEN operating_result_slog END AS operating_result_slog,
    CASE WHEN isfinite(cogs_slog) THEN cogs_slog END AS cogs_slog,
    CASE WHEN isfinite(payroll_slog) THEN payroll_slog END AS payroll_slog,
    CASE WHEN isfinite(depreciation_slog) THEN depreciation_slog END AS depreciation_slog,
    CASE WHEN isfinite(other_opex_slog) THEN other_opex_slog END AS other_opex_slog,
    CASE WHEN isfinite(total_opex_slog) THEN total_opex_slog END AS total_opex_slog,
    CASE WHEN isfinite(revenue_yoy) THEN revenue_yoy END AS revenue_yoy,
    CASE WHEN isfinite(operating_result_yoy) THEN operating_result_yoy END AS operating_result_yoy,
    CASE WHEN isfinite(cogs_yoy) THEN cogs_yoy END AS cogs_yoy,
    CASE WHEN isfinite(payroll_yoy) THEN payroll_yoy END AS payroll_yoy,
    CASE WHEN isfinite(depreciation_yoy) THEN depreciation_yoy END AS depreciation_yoy,
    CASE WHEN isfinite(other_opex_yoy) THEN other_opex_yoy END AS other_opex_yoy,
    CASE WHEN isfinite(total_opex_yoy) THEN total_opex_yoy END AS total_opex_yoy,
    CASE WHEN isfinite(profit_margin) THEN profit_margin END AS profit_margin,
    regexp_replace(nace, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS nace
FROM deal_training
