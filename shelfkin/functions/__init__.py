"""Column expressions for text, timestamps and vectors. All of them run in the JVM."""
