"""Preparation of text corpora for language-model training, as Spark jobs over a documents table.

Nothing outside this subpackage imports it. Each module holds one operator; `queries` binds the
operators to the tables of a folder.
"""
