"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and reads no other column
unless documented. Extra columns may therefore have any name. Nothing else in the library depends on this package.
"""
