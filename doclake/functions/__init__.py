"""Column -> Column building blocks, all built from JVM-side Spark functions."""
