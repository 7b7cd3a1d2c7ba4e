"""Operators that turn a data lake's text files and web pages into LLM training data.

Nothing else in the package depends on this subpackage. The ``README.md`` in this directory
describes the operators, and ``queries`` applies each of them to a folder of tables.
"""
