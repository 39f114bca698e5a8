"""Column expressions shared by the jobs: text cleanup, strict parsing, exact rounding."""
