"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- IDs may be duplicated or missing: each input row is evaluated on its own text;
- other columns are ignored, regardless of name, and filters pass them through unchanged;
- empty input produces an empty result with the usual schema.
"""
