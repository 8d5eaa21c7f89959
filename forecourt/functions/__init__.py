"""Column expressions for messy text, numbers, dates and CSV lines. All of them run inside the JVM."""
