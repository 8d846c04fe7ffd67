"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Null text is treated as an empty string.
"""
