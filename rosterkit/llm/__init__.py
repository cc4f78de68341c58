"""Preparation of text corpora for training language models.

Each module is one operator over a table of documents (``doc_id``, ``text``) or vectors:
removal of repeated passages, near-duplicate components, quality and language, mixing by
domain, nearest neighbours, token ids and counts, scores of a language model, and search
for benchmark items.  Nothing else in the library depends on this package.
"""
