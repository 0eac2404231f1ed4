"""Column expressions for publication records. All run in the JVM, without Python UDFs."""
