"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer `doc_id` and a `text`. Every operator follows these rules:

- Null text is treated as empty, and text is never truncated. An empty corpus returns no rows.
- A null `doc_id` sorts first. Different texts with the same id are separate documents, in an
  arbitrary but deterministic order.
- Other columns are never read, so they may have any name. `with_...` operators pass them through,
  overwriting any that share a name with an output column. `drop_...` and `redact_...` return
  exactly the input columns.
"""
