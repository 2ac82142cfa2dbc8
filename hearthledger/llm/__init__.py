"""Prepare text for training language models: filter, deduplicate, decontaminate and mix it.

The operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Extra columns never affect the result, regardless of their names. Functions that return documents
  pass them through; functions that return a report drop them.
- Empty input produces an empty DataFrame with the usual output schema.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
``hearthledger.llm.jobs`` applies each operator to the tables in an input directory.
"""

from hearthledger.operators.matrices import register_pickle_by_value

register_pickle_by_value(__name__)
