"""Analyses implemented as DataFrame transformations.

Operators that accept `by` use it as a list of grouping columns and process each group (for example,
each dataset) independently.
"""
