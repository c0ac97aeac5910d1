"""Column expressions for strings, monetary amounts, timestamps and shared report measures."""
