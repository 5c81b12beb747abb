"""Column expressions for text, timestamps and source file fields."""
