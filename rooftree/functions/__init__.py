"""Column expressions and small per-object helpers."""
