"""Column expressions for tokenization, fuzzy matching, dates, medical codes, tags and delimited text."""
