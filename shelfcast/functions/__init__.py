"""Column expressions shared by operators and models."""
