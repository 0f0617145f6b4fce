"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. The operators share these conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string, and texts are never truncated.
- Columns added by an operator overwrite input columns of the same name. No other column names are reserved.
- Empty input produces an empty result with the usual output schema.
"""
