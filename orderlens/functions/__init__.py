"""Native column expressions, evaluated entirely in the JVM (no Python UDFs)."""
