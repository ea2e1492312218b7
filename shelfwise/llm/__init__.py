"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Tables of documents carry an
integer ``doc_id`` and a ``text``; further columns are ignored unless an
operator says otherwise.
"""
