"""Operators that prepare a text corpus for training language models.

This subpackage uses the library's shared helpers, but the rest of the library does not import it.
`queries` applies each operator to a directory of tables.
"""
