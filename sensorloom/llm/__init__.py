"""Text preprocessing for LLM training: archiving, filtering, deduplication and tokenization.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents are rows with a string column ``text``. Null text is treated as empty, and invalid UTF-8
  bytes are treated as U+FFFD. Texts of any length are processed without truncation.
- Duplicate rows get no special handling: each produces a result and is included in statistics.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve the input columns, overwriting any with the same name.
"""
