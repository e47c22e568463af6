"""Column expressions shared by the operators: business rules, keys, rounding."""
