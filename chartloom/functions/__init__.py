"""Scalar expression builders. They return Spark SQL strings, so all per-row work stays in the JVM."""
