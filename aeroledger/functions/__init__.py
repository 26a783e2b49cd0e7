"""Column expressions. All of them use only Spark's built-in functions and run in the JVM."""
