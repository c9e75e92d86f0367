"""Column expressions for dates, amounts, display text and CSV records, all run by the JVM."""
