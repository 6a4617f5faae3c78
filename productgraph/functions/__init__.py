"""Column expressions shared by the operators: dates, text and fuzzy scores."""
