"""Column-expression builders. Everything here stays inside the JVM."""
