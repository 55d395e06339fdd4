"""Prepare a text corpus for training: cleaning, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

* Null text is treated as an empty string, and text is processed in full regardless of length.
* Empty input produces an empty result with the usual schema.
* Additional columns may have any name. When input columns are passed through, an output column
  overwrites any input column with the same name.

Nothing else in the library depends on this package.
"""
