"""Operators that turn raw documents and their vectors into training data for language models.

Text operators read the `doc_id` and `text` columns; vector operators read `vec_id` and `embedding`.
All other columns are ignored, regardless of name. An empty input produces an empty result.
Nothing else in the library depends on this package.
"""
