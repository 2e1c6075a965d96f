"""Operations that prepare text corpora for language-model training.

Each module holds one operation as functions from DataFrames to
DataFrames; ``jobs`` applies them to a folder of tables.  Nothing outside
this subpackage imports it.
"""
