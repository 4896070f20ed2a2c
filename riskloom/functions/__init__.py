"""Column-level functions: value repair, parsing and credit arithmetic."""
