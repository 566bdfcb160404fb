"""Column expressions: date rules and the special functions of the purchase models."""
