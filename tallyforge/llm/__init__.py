"""Operators that prepare a text corpus for training a language model.

Each module implements one DataFrame operator; `tallyforge.llm.jobs` applies them to stored tables with production
settings. Documents require `doc_id` and `text` columns, plus `source` where needed for mixing or sharding.

All operators handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- Null ids are preserved and sort last when breaking ties. A null source is treated as a separate source.
- Duplicate rows are counted separately, and each produces its own output row.
- Empty input produces an empty result with the usual schema.
- Extra columns are never referenced by name. When a result preserves the input columns, a column added by the
  operator overwrites any input column of the same name.
"""
