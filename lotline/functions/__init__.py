"""Row-level formatting and parsing, using only built-in Spark functions that run in the JVM."""
