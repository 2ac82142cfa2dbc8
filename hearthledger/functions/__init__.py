"""Native column expressions that run in the JVM, without Python UDFs."""
