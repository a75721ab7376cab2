"""Column expressions shared by the operators: the record rule, typing and ratios."""
