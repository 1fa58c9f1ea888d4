"""Column expressions shared by the operators: slice hashes, names, rules, text."""
