"""Column expressions: strict parsing, grading rules, exact rounding, the calendar."""
