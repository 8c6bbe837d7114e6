"""Column expressions for paths, encodings, timestamps and signatures. All run in the JVM."""
