"""Operators that turn a text corpus into training data for language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless its docstring
says otherwise, an operator handles edge cases as follows.

- A null text is treated as empty, and a null id is passed through unchanged.
- Each input row produces one output row, so duplicates are preserved. Empty input produces empty output.
- Texts are never truncated.
- Operators that compute metrics return only ``doc_id`` and their metric columns. Operators
  that filter or transform preserve all input columns, regardless of name.
"""
