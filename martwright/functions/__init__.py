"""Column expressions for counts, money, dates, text and phone numbers. All run inside the JVM."""
