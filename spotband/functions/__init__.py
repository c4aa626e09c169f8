"""Pure, row-wise column expressions that are evaluated in the JVM."""
