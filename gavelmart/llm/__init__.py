"""Corpus preprocessing for language model training.

The operators take a DataFrame with `doc_id` and `text` columns and share these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- `doc_id` may be null or duplicated. Documents are ordered by `doc_id` with nulls last, then by a
  hash of their text, so results don't depend on row order or partitioning.
- Rows that match on every column an operator reads are duplicates of one document. Each of them
  gets that document's result, unless the operator states otherwise.
- Other columns are never read, regardless of their names. A column added by an operator overwrites
  any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
