"""Column expressions. They use only Spark built-ins, so they work in both batch and streaming."""
