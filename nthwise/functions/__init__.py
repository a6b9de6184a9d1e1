"""Column expressions: pure functions from columns to columns, evaluated inside the JVM."""
