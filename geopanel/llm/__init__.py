"""Operators that prepare text for training language models.

Each module holds one operator on a DataFrame of documents; ``jobs`` applies
them to the tables of a folder.  The rest of geopanel does not depend on this
subpackage.
"""
