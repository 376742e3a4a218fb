"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a ``run_*``
function that applies it to a whole table of a folder. Nothing outside this
subpackage imports it.
"""
