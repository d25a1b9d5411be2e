"""Preprocessing of text corpora and their embeddings for language-model training.

Text operators take a DataFrame with ``doc_id`` (an integer) and ``text``; vector operators take one
with ``vec_id`` and ``embedding``. Operators that return their input rows preserve extra columns,
overwriting any that share a name with an output column. Nothing else in the library imports this
package.
"""
