"""Column expressions: price bands, text rules, key normalisation, numbers."""
