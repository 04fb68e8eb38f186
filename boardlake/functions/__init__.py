"""Column expressions and the one per-page Python helper (HTML fragments)."""
