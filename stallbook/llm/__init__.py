"""Prepare a text corpus for language model training: scoring, scanning, deduplication, packing.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and
follows these rules:

* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
* Text is never truncated, regardless of length.
* Other columns are not read, so they may be null or have any name.
* IDs may be duplicated or null. When the smallest ID is selected, nulls sort last.
* Empty input produces an empty result with the usual schema.
"""
