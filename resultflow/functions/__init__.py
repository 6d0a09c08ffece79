"""Column expressions shared by the jobs: CSV field handling, value coercion and name parsing."""
