"""Column expressions shared by the jobs: parsing, rounding, metrics and labels."""
