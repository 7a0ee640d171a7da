"""Column expressions for money, calendar periods and text, using only Spark built-ins."""
