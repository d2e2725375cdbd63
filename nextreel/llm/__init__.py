"""Prepare text corpora for language-model training: extract, filter, deduplicate and pack.

Operators take a DataFrame of documents with a string ``text`` column. Those that compare documents
also require an integer ``doc_id``. Unless documented otherwise, an operator preserves all input
rows and columns, and its output columns overwrite input columns of the same name.
"""
