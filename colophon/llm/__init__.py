"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is passed through;
- each input row produces one output row, so duplicates are preserved and empty input yields empty output;
- operators that add columns overwrite existing columns of the same name, and all others ignore extra columns;
- each text is processed in full, so it must fit in a single task's memory.
"""
