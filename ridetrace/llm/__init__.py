"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- A document has an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is
  never truncated. Words are delimited by ASCII whitespace.
- Rows with the same ``doc_id`` and ``text`` count as one document and all get the same result.
  A null ``doc_id`` is a valid id, and sorts last wherever the smallest id is preferred.
- Other columns pass through, but are overwritten if their names collide with an output column.
- Empty input yields an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from ridetrace.session import register_pickle_by_value

register_pickle_by_value(__name__)
