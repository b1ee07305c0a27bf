"""Column expressions shared by the operators: tokens, dates, rounding and bands."""
