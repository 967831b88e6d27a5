"""Column expressions shared by the operators (JSON, flags, text, URLs)."""
