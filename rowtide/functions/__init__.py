"""Column expressions. All use Spark's built-in functions and run entirely in the JVM."""
