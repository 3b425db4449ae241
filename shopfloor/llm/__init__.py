"""Operators that prepare training text: language, quality, duplicates, leaks, tokens."""
