"""Column expressions used across operators (all JVM-side except similarity)."""
