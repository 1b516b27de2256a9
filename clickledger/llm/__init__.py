"""Operators that prepare a text corpus for training a language model.

They take DataFrames with the columns `doc_id` and `text` (`vec_id` and `embedding` for vectors).
Extra columns are allowed: an operator either ignores them or passes them through, overwriting any
that share a name with one of its output columns. Nothing else in the library imports this
package.

Texts, lines, shingle sets and vectors are identified by 64-bit hashes. With ten billion distinct
values, about one in two billion is treated as a duplicate because of a hash collision.
"""
