"""Column expressions, and the array conversions that task functions share."""
