"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of texts: archive writing and
reading (``warc``), tokenising (``pieces``), toxicity scoring (``toxicity``),
near-duplicate grouping (``simhash``), quality rules (``quality``), benchmark
overlap (``overlap``), HTML rendering (``html_text``), sharding (``ring``),
personal data (``personal_data``) and repeated passages (``passages``).
``jobs`` applies them to a folder of tables. Nothing else in the library
imports this package.
"""
