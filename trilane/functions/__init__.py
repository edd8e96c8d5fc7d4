"""Column expressions for text, time, geometry and JSON. All of them run inside the JVM."""
