"""Column expressions: pure Spark SQL, no Python UDFs, so they stay inside code generation."""
