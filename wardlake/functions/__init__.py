"""Column expressions for literals, dates, money and text."""
