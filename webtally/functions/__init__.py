"""Column expressions: built-in Spark functions only, evaluated in the JVM."""
