"""Operators that prepare text corpora for language-model training.

Each module holds one operator and its ``*_query(spark, data_dir)`` form, which applies it to the whole
``documents`` (or ``conversations``) table of a folder.  Nothing else in the library imports this subpackage.
"""
