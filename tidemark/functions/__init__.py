"""Column expressions shared by all operators. Everything here runs inside the JVM."""
