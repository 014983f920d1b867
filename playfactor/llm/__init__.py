"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- An operator that adds columns keeps every row, and overwrites input columns with the same names.
- An operator whose result is keyed by id drops rows with a null id, and ignores other columns.
- An empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
