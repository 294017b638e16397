"""Column expressions for the report's business rules, using only built-in Spark functions."""
