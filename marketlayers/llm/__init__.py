"""Text preprocessing for language model training: scoring, filtering, deduplication and packing.

A corpus is any DataFrame with an integer `doc_id` and a string `text`. Throughout the package:

- Null text is treated as an empty string, and input text is never truncated.
- An empty corpus produces an empty result with the usual schema.
- Reports read only the columns they need. Filters pass all other columns through unchanged,
  regardless of their names.
- Each operator documents how it handles null ids and duplicate rows.
"""
