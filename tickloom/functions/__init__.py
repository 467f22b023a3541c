"""Column expressions: times, prices, identifiers, JSON values and type coercion."""
