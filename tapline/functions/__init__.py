"""Column expressions shared by the jobs: coordinate parsing, text cleaning, geometry."""
