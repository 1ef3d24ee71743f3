"""Text corpus preparation for language model training: scoring, deduplication, mixing and packing.

All operators take documents with an integer ``doc_id`` and a ``text``, and follow these conventions:

- Null text is treated as empty, and text is never truncated. Each text must fit in a task's memory.
- Rows with a null ``doc_id`` are dropped, since no result could reference them.
- Rows that share a ``doc_id`` are assumed to be duplicates. Each operator documents how it handles them.
- Columns that an operator doesn't use are ignored regardless of their names, and functions that
  return the documents themselves pass them through unchanged.
- Empty input produces an empty result with the usual schema.

A word is a run of characters other than the space and the ASCII controls from tab to carriage return.
"""
