"""Jobs that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``jobs`` applies the
operators to a folder of tables. Nothing else in the package imports this one.
"""
