"""Column expressions shared by the operators. All use Spark built-ins, so they run entirely in the JVM."""
