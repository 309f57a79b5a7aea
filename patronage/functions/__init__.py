"""Column expressions and statistics helpers shared by the operators."""
