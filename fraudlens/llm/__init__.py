"""Text operators for preparing language-model training data.

Each module holds one operator as functions from DataFrame to DataFrame; the
shared helpers are ``text_arrays`` (vectorised words and shingles of an Arrow
column) and ``links`` (components of a link table, intermediate tables).
"""
