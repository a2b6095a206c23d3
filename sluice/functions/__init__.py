"""Column expressions used inside the operators: text, patterns and JSON."""
