"""Column expressions shared by several operators (all JVM-side built-ins)."""
