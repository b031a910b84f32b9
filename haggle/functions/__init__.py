"""Column expressions. All use built-in Spark functions, except the two Arrow UDFs in ``markup``."""
