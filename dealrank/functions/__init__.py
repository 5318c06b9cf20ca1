"""Column expressions for names, dates and numbers, and the per-pair name scorer."""
