"""Column expressions for numbers, vectors, text, timestamps and losses.

Most functions take column names and build a single SQL expression, which keeps query planning fast
even when the expression has a term for every feature.
"""
