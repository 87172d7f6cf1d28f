"""Corpus preparation for language model training: filtering, deduplication, mixing, token files.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns; other columns are passed through.
Unless a function documents otherwise:

- null text is treated as empty, and text is never truncated;
- duplicate rows are processed like any other row, and empty input gives an empty result;
- a ``with_...`` function overwrites input columns that share a name with its output columns, and
  reserves no other column names.

Fitting, deduplicating, mixing and writing token files scan their input more than once, so pass them
a materialised table rather than a DataFrame with a long lineage.
"""
