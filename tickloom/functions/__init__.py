"""Column expressions for prices, times and JSON payloads. All of them run in the JVM."""
