"""Column expressions: zone-free time arithmetic, feature encodings, forecast bands."""
