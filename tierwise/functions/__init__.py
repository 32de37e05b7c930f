"""Column expressions for scoring formulas, per-row rule lookups, and dates and times."""
