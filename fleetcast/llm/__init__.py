"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Its operators take DataFrames and follow these conventions:

* A document is a row with ``doc_id`` (long) and ``text``. Documents with smaller ids count as earlier.
* Operators that annotate or rewrite documents return one row per input row. Other columns pass through,
  unless overwritten by an output column of the same name.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are materialized to shared storage, so losing an executor only reruns its in-flight tasks.
"""
