"""Preprocessing of document corpora into training data for language models.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

* Null text is treated as an empty string, and text is never truncated. Python code processes batches of a few
  megabytes of text, or a single longer text, and may use up to tens of times that size in memory.
* ``doc_id`` may be null or non-unique. Nulls sort last. Rows with the same ID and text are duplicates of a single
  document, and reports keep one output row for each of them.
* Empty input produces an empty result.
* Other columns are never read. An operator that adds columns overwrites input columns with the same names and
  passes all others through.
"""
