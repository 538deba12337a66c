"""Corpus preparation for LLM training: scoring, deduplication, secret scanning, tokenization and packing.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``. The
following rules apply to all operators, and each one's docstring explains how they affect its output:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Rows with a null ``doc_id`` are dropped, since results could not reference them.
- Texts are never truncated, so a task needs memory proportional to its longest text.
- Rows with a duplicate ``doc_id`` are all processed. When results are joined back to the input,
  ``version`` (a hash of the text) distinguishes different texts with the same ID.
- Other columns are ignored regardless of name; functions that return documents pass them through.
- Empty input produces an empty result with the usual schema.
"""
