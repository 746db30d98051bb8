"""Column expressions for JSON fields, feed paths, email addresses, monetary amounts and timestamps."""
