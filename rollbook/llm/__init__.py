"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and return a DataFrame. ``jobs`` runs each
operator on a directory of tables. Unless documented otherwise:

- Words are split on ASCII whitespace, and only A to Z are lowercased.
- Null text is treated as empty, and texts are never truncated.
- Null and duplicate ids are preserved; every input row gets its own result.
- Other columns are never read. When they are passed through, result columns overwrite those with the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
