"""Generic DataFrame operators for nested data, dimensional modelling and checks."""
