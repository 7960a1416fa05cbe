"""Column expressions used across the jobs; all of them run inside the JVM."""
