"""Operators that prepare a text corpus for model training.

Each module holds one operator over DataFrames of any columns; ``queries`` applies them to
the tables of a corpus folder. Modules that run Python on executors are imported there by
name, so a cluster needs this package on its Python path (``--py-files``).
"""
