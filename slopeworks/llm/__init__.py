"""Operators that prepare a text corpus for training a language model.

All operators take a table with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Row-level operators (toxicity, PII, licenses, main text extraction) preserve all input rows and
  columns. Their output columns overwrite input columns of the same name.
- Cross-document operators read only the ID and text, and drop rows with a null ID because they
  cannot be referenced. Each ID is assumed to identify a single text, and duplicate rows each
  receive the same result.
- Empty input produces an empty result with the usual schema.
"""
