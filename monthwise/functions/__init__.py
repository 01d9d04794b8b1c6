"""Column expressions shared by the operators: calendar, parsing, predicates."""
