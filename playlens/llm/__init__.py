"""Operators that turn a raw corpus into training data for language models.

They take DataFrames and share these conventions:

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Each input row, including duplicates, produces one output row unless the operator documents otherwise.
- Operators that add columns pass all others through. An input column with an output column's name is overwritten.

Nothing else in playlens depends on this package.
"""
