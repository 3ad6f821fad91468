"""Column expressions shared by the operators and the case studies."""
