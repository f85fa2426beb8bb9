"""Preparation of text for training language models.

Each module holds one operator on DataFrames; :mod:`fleetlake.llm.jobs` runs
them over a folder of tables.  Nothing else in the library imports this package.
"""
