"""Column expressions for timestamps, the message format and engagement metrics."""
