"""Column and SQL expressions that run inside the JVM."""
