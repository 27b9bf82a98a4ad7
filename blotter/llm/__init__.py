"""Text-corpus preparation for language models: rules, classifiers, duplicates, mixing and layout.

The operators take and return DataFrames with a text column and an id column.
Nothing outside this subpackage depends on it.
"""
