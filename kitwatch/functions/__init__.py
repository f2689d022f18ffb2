"""Column expressions that use only built-in Spark functions and never raise on invalid values."""
