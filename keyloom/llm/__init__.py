"""Operators that prepare a text corpus for training a language model.

Corpus operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Each input row produces one output row. Duplicate rows are preserved and get identical results,
  and empty input produces empty output.
- Null text is treated as an empty string. Null IDs are preserved and sort last.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Each document is processed in full, regardless of length. A task needs memory of roughly 40 times
  the size of a text block or of its longest document, whichever is larger.
- The input may be evaluated more than once, so it must be deterministic.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
