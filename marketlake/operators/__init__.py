"""DataFrame -> DataFrame operators: validation, cleaning, loads, marts,
reports and quality checks."""
