"""Column expressions: cleaning, parsing and exact rounding, all JVM-side."""
