"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrame(s) to a DataFrame
that works on any table with the named columns.  `queries` applies them to a
folder of tables (`documents`, `labels`, `benchmark`, `conversations`).
"""
