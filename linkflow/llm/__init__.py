"""Text preprocessing for language model training: filtering, scoring, deduplication, sharding and packing.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A document is identified by its id and text. Rows that match on both are one document and get the same result. Rows
  that share only an id are different documents. Null ids are allowed and sort last.
- Empty input produces empty output.
- Other columns are never read. Columns added by an operator overwrite input columns of the same name.

Nothing else in ``linkflow`` depends on this package.
"""
