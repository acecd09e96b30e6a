"""Text corpus preprocessing for language model training.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Reports have one row per input row, and an empty table produces an
  empty report.
- Reports ignore extra columns, regardless of name. Operators that return documents preserve extra
  columns, unless an added column has the same name.
"""
