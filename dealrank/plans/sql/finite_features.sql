-- the sixteen features with NULL, NaN and infinities as 0
SELECT DISTINCT ON (orgnr, year)
    orgnr, year,
    CASE WHEN isfinite(board_changes_last_year) THEN board_changes_last_year ELSE 0.0 END AS board_changes_last_year,
    CASE WHEN isfinite(revenue_slog) THEN revenue_slog ELSE 0.0 END AS revenue_slog,
    CASE WHEN isfinite(operating_result_slog) THEN operating_result_slog ELSE 0.0 END AS operating_result_slog,
    CASE WHEN isfinite(cogs_slog) THEN cogs_slog ELSE 0.0 END AS cogs_slog,
    CASE WHEN isfinite(payroll_slog) THEN payroll_slog ELSE 0.0 END AS payroll_slog,
    CASE WHEN isfinite(depreciation_slog) THEN depreciation_slog ELSE 0.0 END AS depreciation_slog,
    CASE WHEN isfinite(other_opex_slog) THEN other_opex_slog ELSE 0.0 END AS other_opex_slog,
    CASE WHEN isfinite(total_opex_slog) THEN total_opex_slog ELSE 0.0 END AS total_opex_slog,
    CASE WHEN isfinite(revenue_yoy) THEN revenue_yoy ELSE 0.0 END AS revenue_yoy,
    CASE WHEN isfinite(operating_result_yoy) THEN operating_result_yoy ELSE 0.0 END AS operating_result_yoy,
    CASE WHEN isfinite(cogs_yoy) THEN cogs_yoy ELSE 0.0 END AS cogs_yoy,
    CASE WHEN isfinite(payroll_yoy) THEN payroll_yoy ELSE 0.0 END AS payroll_yoy,
    CASE WHEN isfinite(depreciation_yoy) THEN depreciation_yoy ELSE 0.0 END AS depreciation_yoy,
    CASE WHEN isfinite(other_opex_yoy) THEN other_opex_yoy ELSE 0.0 END AS other_opex_yoy,
    CASE WHEN isfinite(total_opex_yoy) THEN total_opex_yoy ELSE 0.0 END AS total_opex_yoy,
    CASE WHEN isfinite(profit_margin) THEN profit_margin ELSE 0.0 END AS profit_margin
FROM deal_training
