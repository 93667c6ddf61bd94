"""Table readers with declared schemas, request-table builders and durable sinks."""
