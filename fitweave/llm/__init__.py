"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; ``fitweave.llm.jobs`` applies
them to the tables of a data folder. Nothing outside this subpackage uses it.
"""
