"""Preparation of text corpora for language-model training.

Each module holds one operation over a frame of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or pages; ``queries`` applies them to whole tables.  Nothing outside
this subpackage imports it.
"""
