"""Column expressions shared by the jobs: splits, text normalisation, parsing, array maths."""
