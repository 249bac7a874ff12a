"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a ``documents`` table (doc_id, text, lang,
source, ...); :mod:`chalut.llm.queries` applies them to a folder of tables.
"""
