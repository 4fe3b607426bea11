"""Preparation of text corpora for training language models: filtering, deduplication, search and mixing.

Operators take a ``documents`` DataFrame with an integer ``doc_id`` column and a ``text`` column. Output columns
overwrite input columns of the same name; all other columns pass through, regardless of their names.
"""
