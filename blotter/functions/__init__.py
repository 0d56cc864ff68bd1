"""Column expressions shared by the operators: timestamp strings, JSON payloads, money and codes."""
