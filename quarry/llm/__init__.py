"""Operators that prepare documents for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame with
its own parameters, and one job that applies it to the ``documents`` or
``embeddings`` table of a data folder.  Nothing else in the library imports
this subpackage.
"""
