"""Column expressions for timestamps, paths, log lines and markup. All of them run inside the JVM."""
