"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents and can be used on
its own; :mod:`courtline.llm.queries` applies them to the ``documents`` table
of a data folder. Nothing else in the library imports this package.
"""
