"""Operators that transform a table of documents into training data for a language model.

Unless documented otherwise, operators read the columns ``doc_id`` (an integer) and ``text``.
Operators that add columns overwrite input columns of the same name and preserve all others.
Operators that return a new table ignore other columns. Each docstring describes how edge cases
are handled.

The rest of the library does not depend on this subpackage.
"""
