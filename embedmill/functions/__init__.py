"""Column expressions and the NumPy routines used by the vectorised UDFs."""
