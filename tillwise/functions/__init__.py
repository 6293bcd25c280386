"""Column expressions shared by the operators: arithmetic, calendar fields and labels."""
