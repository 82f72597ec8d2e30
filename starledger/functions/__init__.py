"""Column expressions used across the library (no UDFs; all JVM-side)."""
