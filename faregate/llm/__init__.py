"""Text and embedding preprocessing for language model training.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns, and vectors
have ``vec_id`` and ``embedding``. An operator that adds columns overwrites input columns with the
same names and preserves all others, regardless of name. Nothing else in the library depends on
this package.
"""
