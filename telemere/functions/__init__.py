"""Column expressions for timestamps, measurements and JSON payloads. All of them run natively in the JVM."""
