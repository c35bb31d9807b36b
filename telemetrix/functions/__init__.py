"""Column expressions: per-row derivations that stay inside the JVM."""
