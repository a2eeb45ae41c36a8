"""Column expressions shared by the operators: exact rounding, term matching and labels."""
