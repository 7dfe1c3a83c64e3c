"""Operators that turn a text corpus and its embeddings into training data for language models.

Documents have ``doc_id`` and ``text``; vectors have ``vec_id`` and ``embedding``. Token ids are
serialized as *packed ids*: a binary value of little-endian unsigned 32-bit integers. ``jobs``
applies each operator to a folder of tables. Nothing else in the library depends on this package.
"""
