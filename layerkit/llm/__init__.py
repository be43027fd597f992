"""Operators for preparing language-model training data.

Each module holds one operator over a DataFrame and, where it has one, the
query ``(spark, tables_folder) -> DataFrame`` that applies it to a whole
table.  Nothing else in the library imports this package.
"""
