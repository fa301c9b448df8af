"""Column expressions, ordered scans and distribution tails shared by the operators."""
