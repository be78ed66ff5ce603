"""Operators that turn crawled pages and raw documents into training text for language models.

Nothing else in the library depends on this subpackage.
"""
