"""Operators for preparing training text at scale: near-duplicates, repeated passages, language, mixing, tokens, URLs.

Every operator takes DataFrames and returns DataFrames.  The functions named
``*_table`` take (spark, folder), read ``<folder>/<table>.parquet`` and apply
the operator to the whole table with its default parameters.
"""
