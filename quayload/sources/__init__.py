"""DataFrame readers for files, databases, message topics and HTTP services."""
