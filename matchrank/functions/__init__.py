"""Column expressions for parsing manually entered text, splitting CSV records, calendar logic and rounding."""
