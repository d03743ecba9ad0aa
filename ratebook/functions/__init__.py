"""Column expressions for names, timestamps, money and feed values. All of them run in the JVM."""
