"""Column expressions for money, dates, text, CSV and JSON. All of them run in the JVM."""
