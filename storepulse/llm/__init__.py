"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer `doc_id` and a `text` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces empty output.
- An operator that adds columns overwrites existing columns of the same name and passes all others through.
- Words are delimited by ASCII whitespace. Case-insensitive operations lowercase only A to Z.

Each operator's docstring describes how it handles ties, duplicate rows and null ids.
"""
